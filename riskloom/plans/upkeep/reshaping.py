"""Schema migration for stored tables, such as when features are added or dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from riskloom.functions.risk import outlier_flag
from riskloom.jobs import job
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.inputs import read_input
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.tables import Table


def reshape(table: Table, transform: Callable[[DataFrame], DataFrame]) -> None:
    """Apply ``transform`` to a table and atomically overwrite its data and schema."""
    table.replace(transform(table.read()), replace_schema=True)


def placeless_features(payments: DataFrame) -> DataFrame:
    """Drop coordinates and source, cast the label to long, and add the outlier flag and hour."""
    return payments.select(
        *PAYMENT_KEY,
        "amount",
        "transaction_type",
        col("fraud_label").cast("long"),
        outlier_flag().alias("is_outlier"),
        hour("ts").alias("hour_of_day"),
    )


@job
def replace_table_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history to a feature table, migrate its schema in place, and read it back."""
    table = Lakehouse(spark, output_dir).table("features")
    table.replace(read_input(spark, data_dir, "txn_history"), replace_schema=True)
    reshape(table, placeless_features)
    return table.read()
