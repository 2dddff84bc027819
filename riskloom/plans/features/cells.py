"""Trailing-window payment velocity per geographic grid cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riskloom.functions.clock import DAY, HOUR
from riskloom.functions.numbers import to_int_hundredths
from riskloom.jobs import job
from riskloom.operators.velocity import CELL, with_cell_sums, with_velocity
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.inputs import read_input

HORIZONS = {"10m": 600, "1h": HOUR, "1d": DAY, "7d": 7 * DAY}


def compute_horizon_features(payments_df: DataFrame) -> DataFrame:
    """Compute cell payment counts and exact cent totals over ``HORIZONS`` per timestamped payment."""
    measures = {"count": count("*"), "cents": F.sum(to_int_hundredths(col("amount")))}
    window_sums = {
        f"{measure}_{label}": (measure, seconds)
        for measure in measures
        for label, seconds in HORIZONS.items()
    }
    timestamped_df = payments_df.filter("ts IS NOT NULL")
    return with_cell_sums(timestamped_df, measures, window_sums).select(
        *PAYMENT_KEY, *window_sums
    )


@job
def cell_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count the payments in its grid cell over the past hour."""
    history_df = read_input(spark, data_dir, "txn_history")
    return with_velocity(history_df).select(*PAYMENT_KEY, *CELL, "tx_velocity")


@job
def multi_horizon_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell velocity by count and amount over 10-minute, 1-hour, 1-day and 7-day windows."""
    return compute_horizon_features(read_input(spark, data_dir, "txn_history"))
