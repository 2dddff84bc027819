"""Mobile-money account activity: distinct sender counts and heavy-hitter recipients."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from riskloom.functions.clock import feed_hours_to_timestamp
from riskloom.jobs import job
from riskloom.sources.inputs import read_input

# A sketch of 2 ** 15 registers takes 16 KiB and has a standard error of 0.6%.
SKETCH_BITS = 15
# A recipient is a heavy hitter if it receives at least one in this many payments.
HEAVY_HITTER_ONE_IN = 1000


def estimate_active_senders(wallet_txns: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct sender counts for each day.

    Payments are scanned once to build one HyperLogLog sketch per day. Longer periods are unions
    of those sketches, so the unpartitioned window holds only one row per calendar day.
    """
    daily_sketches = (
        wallet_txns.dropna(subset=["step", "name_orig"])
        .groupBy(feed_hours_to_timestamp(col("step")).cast("date").alias("txn_date"))
        .agg(
            count("*").alias("n_rows"),
            # Hash the name first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("name_orig"), SKETCH_BITS).alias("senders"),
        )
    )
    date_window = Window.orderBy(unix_date("txn_date"))
    frame_starts = {
        "senders_day": 0,
        "senders_7d": -6,
        "senders_to_date": Window.unboundedPreceding,
    }
    merged_sketch = hll_union_agg("senders")
    estimates = {
        name: hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(start, 0))
        )
        for name, start in frame_starts.items()
    }
    return daily_sketches.withColumns(estimates).drop("senders")


def find_frequent_recipients(
    wallet_txns: DataFrame, one_in_n: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return recipients that receive at least ``1 / one_in_n`` of all payments.

    Partial aggregation before the shuffle handles the skew from heavy hitters, so
    ``estimated_rows`` is an exact count.
    """
    received = wallet_txns.filter("name_dest IS NOT NULL")
    return (
        received.groupBy("name_dest")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", received.agg(count("*")).scalar())
        .filter(col("estimated_rows") * one_in_n >= col("total_rows"))
    )


@job
def distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct senders per day, per trailing week and to date."""
    return estimate_active_senders(read_input(spark, data_dir, "wallet_txns"))


@job
def heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that receive a large share of all mobile-money payments."""
    return find_frequent_recipients(read_input(spark, data_dir, "wallet_txns"))
