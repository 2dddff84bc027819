"""Detect structuring: large sums split into payments that each stay below the outlier threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from riskloom.functions.clock import HOUR
from riskloom.functions.numbers import to_int_hundredths
from riskloom.functions.risk import OUTLIER_AMOUNT
from riskloom.jobs import job
from riskloom.operators.trailing import SECOND, with_trailing_sums
from riskloom.sources.inputs import read_input

# Transaction types that move funds to another account or withdraw them as cash.
OUTGOING_TYPES = ("TRANSFER", "CASH_OUT")
WINDOW_STEPS = 24


def detect_structuring(
    wallet_txns: DataFrame, threshold: float = OUTLIER_AMOUNT
) -> DataFrame:
    """Find (sender, step) pairs where the rolling total of outgoing payments exceeds ``threshold``.

    Totals cover the trailing 24 steps and include only payments at or below the threshold. Exact
    duplicate rows are counted once.
    """
    aggregations = {
        "payments": count("*"),
        "frauds": count_if(col("is_fraud") == 1),
        "cents": F.sum(to_int_hundredths(col("amount"))),
    }
    within_threshold = (col("amount") > 0) & (col("amount") <= threshold)
    per_step = (
        wallet_txns.dropna(subset=["step", "name_orig"])
        .filter(col("txn_type").isin(*OUTGOING_TYPES) & within_threshold)
        .distinct()
        .groupBy("name_orig", "step")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn(SECOND, col("step").cast("long") * HOUR)
    )
    trailing_sums = {
        f"{name}_24h": (name, (WINDOW_STEPS - 1) * HOUR) for name in aggregations
    }
    return (
        with_trailing_sums(per_step, ["name_orig"], trailing_sums)
        .filter(col("cents_24h") > threshold * 100)
        .select("name_orig", "step", *trailing_sums)
    )


@job
def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose smaller payments total more than the outlier threshold in 24 hours."""
    return detect_structuring(read_input(spark, data_dir, "wallet_txns"))
