"""Names, file patterns and schemas of the three payment feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import StructType

from riskloom.schemas import ANON_FEED, CARD_FEED, MEASUREMENTS, WALLET_FEED


@dataclass(frozen=True, eq=False)
class Feed:
    """A payment data source. The ``*_column`` fields refer to columns in ``schema``."""

    name: str
    source_tag: str
    file_pattern: str
    schema: StructType
    csv_headings: Mapping[str, str]
    id_column: str | None
    time_column: str
    amount_column: str
    label_column: str

    @property
    def table(self) -> str:
        """The name of the feed's input table."""
        return f"{self.name}_txns"

    @property
    def headings(self) -> list[str]:
        """The expected CSV header names."""
        return [self.heading(column) for column in self.schema.names]

    def heading(self, column: str) -> str:
        """Return the CSV header name for a schema column."""
        return self.csv_headings.get(column, column)

    def delivers(self, file_name: Column) -> Column:
        """Check whether a base name matches the feed's pattern, which may contain one ``*``."""
        prefix, wildcard, suffix = self.file_pattern.partition("*")
        if not wildcard:
            return file_name == prefix
        return file_name.startswith(prefix) & file_name.endswith(suffix)


# Source tags, file names and CSV headers follow the upstream sources' naming.
CARD = Feed(
    name="card",
    source_tag="kaggle_primary",
    file_pattern="fraudTrain.csv",
    schema=CARD_FEED,
    csv_headings={"lon": "long"},
    id_column="trans_num",
    time_column="trans_date_trans_time",
    amount_column="amt",
    label_column="is_fraud",
)
ANON = Feed(
    name="anon",
    source_tag="ulb_benchmark",
    file_pattern="creditcard.csv",
    schema=ANON_FEED,
    csv_headings={"time_sec": "Time", "amount": "Amount", "class_label": "Class"}
    | {column: column.upper() for column in MEASUREMENTS},
    id_column=None,
    time_column="time_sec",
    amount_column="amount",
    label_column="class_label",
)
WALLET = Feed(
    name="wallet",
    source_tag="paysim",
    file_pattern="PS_2017*.csv",
    schema=WALLET_FEED,
    csv_headings={
        "txn_type": "type",
        "name_orig": "nameOrig",
        "old_balance": "oldBalance",
        "new_balance": "newBalance",
        "name_dest": "nameDest",
        "is_fraud": "isFraud",
    },
    id_column="name_orig",
    time_column="step",
    amount_column="amount",
    label_column="is_fraud",
)

FEEDS = (CARD, ANON, WALLET)
