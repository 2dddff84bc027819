"""Point-in-time features from card and merchant history, with no look-ahead leakage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, try_divide

from riskloom.functions.clock import HOUR, to_epoch_seconds
from riskloom.functions.geo import great_circle_km
from riskloom.functions.numbers import divide_or_zero
from riskloom.functions.parsing import parse_timestamp
from riskloom.jobs import job
from riskloom.operators.joins import with_group_aggregates
from riskloom.operators.ordered import scan_groups
from riskloom.operators.trailing import SECOND, with_prior_aggregates
from riskloom.scratch import materialize
from riskloom.sources.inputs import read_input

SPEND_DAYS = 30
TRAVEL_MIN_KM = 100.0
TRAVEL_MAX_KMH = 900.0
# Smooth each merchant's fraud rate with this many pseudo-observations at the global rate.
PRIOR_STRENGTH = 20


def filter_timestamped_card_rows(card_df: DataFrame) -> DataFrame:
    """Parse the transaction time into ``ts`` and drop rows without a valid timestamp."""
    parsed_df = card_df.withColumn("ts", parse_timestamp(col("trans_date_trans_time")))
    return parsed_df.filter("ts IS NOT NULL")


def compute_spend_history(
    card_df: DataFrame, lookback_days: int = SPEND_DAYS
) -> DataFrame:
    """Compute each payment's trailing card count, mean, max and time since the previous payment."""
    payments_df = (
        filter_timestamped_card_rows(card_df)
        .dropna(subset=["card_id", "amt"])
        .groupBy("card_id", "trans_num", "ts")
        .agg(F.max("amt").alias("amount"))
    )
    per_second_aggs = [
        count("*").alias("rows"),
        F.sum("amount").alias("spent"),
        F.max("amount").alias("max"),
    ]
    features_df = with_group_aggregates(
        payments_df.withColumn(SECOND, to_epoch_seconds(col("ts"))),
        keys=["card_id", SECOND],
        aggregates=per_second_aggs,
        spread_by=["trans_num"],
        refine=lambda df: with_prior_aggregates(
            df, ["card_id"], lookback_days, ["rows", "spent"], ["max"]
        ),
    )
    return features_df.selectExpr(
        *payments_df.columns,
        "coalesce(prior_rows, 0) AS prior_count",
        "prior_spent / prior_rows AS prior_mean",
        "prior_max",
        f"{SECOND} - previous_second AS seconds_since_last",
    )


def detect_impossible_travel(
    card_df: DataFrame, min_km: float = TRAVEL_MIN_KM, max_kmh: float = TRAVEL_MAX_KMH
) -> DataFrame:
    """Return card events whose distance and speed from the previous event exceed the thresholds."""
    event_cols = ["ts", "merch_lat", "merch_long"]
    events_df = (
        filter_timestamped_card_rows(card_df)
        .select("card_id", *event_cols)
        .dropna()
        .distinct()
    )
    distance_km = great_circle_km(
        (col("previous.merch_lat"), col("previous.merch_long")),
        (col("merch_lat"), col("merch_long")),
    )
    elapsed_hours = (
        to_epoch_seconds(col("ts")) - to_epoch_seconds(col("previous_ts"))
    ) / HOUR
    return (
        scan_groups(events_df, ["card_id"], event_cols, previous=event_cols)
        .select(
            *events_df.columns,
            col("previous.ts").alias("previous_ts"),
            distance_km.alias("km"),
        )
        .withColumn("kmh", try_divide("km", elapsed_hours))
        .filter((col("km") > min_km) & coalesce(col("kmh") > max_kmh, lit(True)))
    )


def compute_merchant_fraud_rates(
    card_df: DataFrame, prior_strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Compute daily merchant fraud rates from earlier days, smoothed toward the global rate."""
    merchant_daily_df = materialize(
        filter_timestamped_card_rows(card_df)
        .filter("merchant IS NOT NULL AND is_fraud IN (0, 1)")
        .groupBy("merchant", "trans_num", "ts")
        .agg(F.max("is_fraud").alias("is_fraud"))
        .groupBy("merchant", col("ts").cast("date").alias("txn_date"))
        .agg(count("*").alias("payments"), F.sum("is_fraud").alias("frauds"))
    )

    # Each window partition has one row per calendar day, regardless of payment volume.
    def sum_prior_days(daily_df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("txn_date")
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = [
            F.sum(name).over(window).alias(f"prior_{name}")
            for name in ("payments", "frauds")
        ]
        return daily_df.select(*keys, "txn_date", *sums).fillna(0)

    prior_payments = col("prior_payments")
    prior_frauds = col("prior_frauds")
    global_daily_df = merchant_daily_df.groupBy("txn_date").agg(
        *(F.sum(c).alias(c) for c in ("payments", "frauds"))
    )
    base_rates_df = sum_prior_days(global_daily_df).select(
        "txn_date", divide_or_zero(prior_frauds, prior_payments).alias("base_rate")
    )
    smoothed_rate = (prior_frauds + col("base_rate") * prior_strength) / (
        prior_payments + prior_strength
    )
    return (
        sum_prior_days(merchant_daily_df, "merchant")
        .join(broadcast(base_rates_df), "txn_date")
        .select(
            "merchant",
            "txn_date",
            prior_payments,
            prior_frauds,
            "base_rate",
            smoothed_rate.alias("risk"),
        )
    )


@job
def card_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day card spend features for each payment."""
    return compute_spend_history(read_input(spark, data_dir, "card_txns"))


@job
def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive uses of a card that imply an impossible travel speed."""
    return detect_impossible_travel(read_input(spark, data_dir, "card_txns"))


@job
def merchant_prior_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily merchant fraud rates without leaking same-day or future labels."""
    return compute_merchant_fraud_rates(read_input(spark, data_dir, "card_txns"))
