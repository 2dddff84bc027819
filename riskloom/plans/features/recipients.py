"""24-hour recipient velocity for mobile-money payments, which have no location data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead

from riskloom.functions.numbers import to_int_hundredths, nan_as_null, total
from riskloom.jobs import job
from riskloom.operators.hot_keys import HotKeys
from riskloom.sources.inputs import read_input

_WINDOW_STEPS = 24
_RECIPIENT_SENDER_KEY = ("name_dest", "name_orig")
_MEASURES = ("payments", "senders", "cents")


def compute_recipient_activity(wallet_df: DataFrame) -> DataFrame:
    """Compute trailing 24-step payment count, distinct senders and cents per recipient and step.

    Uses deltas to avoid collecting sets of senders. Each (recipient, sender, step) aggregate is
    added at its step and subtracted 24 steps later. If the sender pays again sooner, their earlier
    sender count is subtracted then, so they count once. A running sum of the deltas, over at most
    one row per hour and recipient, gives exact totals.
    """
    valid_df = wallet_df.dropna(subset=["step", "name_dest"])
    sender_steps_df = HotKeys(valid_df, _RECIPIENT_SENDER_KEY).within_keys(
        valid_df, _aggregate_sender_steps
    )
    return HotKeys(valid_df, ["name_dest"]).within_keys(
        sender_steps_df, _compute_running_totals
    )


@job
def recipient_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24-hour payment count, distinct senders and amount per mobile-money recipient."""
    return compute_recipient_activity(read_input(spark, data_dir, "wallet_txns"))


def _aggregate_sender_steps(rows: DataFrame) -> DataFrame:
    """Aggregate payments and cents by recipient, sender and step, and add the pair's next step."""
    cents = to_int_hundredths(nan_as_null(col("amount")))
    return (
        rows.distinct()
        .groupBy(*_RECIPIENT_SENDER_KEY, col("step").cast("long").alias("step"))
        .agg(count("*").alias("payments"), total(cents).alias("cents"))
        .withColumn(
            "next_visit",
            lead("step").over(
                Window.partitionBy(*_RECIPIENT_SENDER_KEY).orderBy("step")
            ),
        )
    )


def _compute_running_totals(visits: DataFrame) -> DataFrame:
    """Return the running sum of window deltas for each recipient and step that has a payment."""
    deltas_df = visits.withColumns(
        {
            "expiry": col("step") + _WINDOW_STEPS,
            "senders": col("name_orig").isNotNull().cast("long"),
        }
    ).selectExpr(
        "name_dest",
        """inline(array(
            struct(step, true AS occurs, payments, senders, cents),
            struct(expiry AS step, false AS occurs, -payments AS payments, 0L AS senders,
                   -cents AS cents),
            struct(least(expiry, next_visit) AS step, false AS occurs, 0L AS payments,
                   -senders AS senders, 0L AS cents)))""",
    )
    step_deltas_df = deltas_df.groupBy("name_dest", "step").agg(
        F.max("occurs").alias("occurs"),
        *(F.sum(name).alias(name) for name in _MEASURES),
    )
    window = Window.partitionBy("name_dest").orderBy("step")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {f"{name}_24h": F.sum(name).over(window) for name in _MEASURES}
    return (
        step_deltas_df.withColumns(running_totals)
        .filter("occurs")
        .select("name_dest", col("step").cast("int"), *running_totals)
    )
