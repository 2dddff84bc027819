"""Incremental loading of feed data into the payments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from riskloom.functions.risk import is_fraud, outlier_flag
from riskloom.plans.lakehouse.silver import clean, survivors
from riskloom.schemas import SILVER
from riskloom.sources.changes import ChangeTable


class PaymentStore:
    """An append-only Silver table that is loaded incrementally without rewriting existing files.

    Rows are deduplicated deterministically on read, so the result does not depend on load order
    or batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = ChangeTable(spark, path, SILVER, survivors)

    def start_from(self, payments: DataFrame) -> None:
        """Initialise the table from deduplicated payments. No-op if it is already in use."""
        self.table.start_from(lambda: payments.withColumn("is_outlier", outlier_flag()))

    def add_load(self, load_name: str, harmonised: DataFrame) -> bool:
        """Clean and append a load unless its name already exists. Return whether it was appended.

        The name is committed atomically with the rows, so all loads can be replayed on restart.
        """
        if self.table.has(load_name):
            return False
        self.table.append(clean(harmonised, load_name, deduplicate=False), load_name)
        return True


def compute_daily_totals(silver: DataFrame) -> DataFrame:
    """Compute payment, fraud and outlier counts and the total amount per source and date."""
    return silver.groupBy("source_tag", col("ts").cast("date").alias("txn_date")).agg(
        count("*").alias("payments"),
        count_if(is_fraud()).alias("frauds"),
        F.sum("is_outlier").alias("outliers"),
        F.sum("amount").alias("volume"),
    )
