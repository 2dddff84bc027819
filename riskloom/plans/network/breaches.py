"""Common point of purchase analysis to find merchants where cards may have been compromised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    try_divide,
    when,
)

from riskloom.jobs import job
from riskloom.operators.joins import with_group_aggregates
from riskloom.plans.features.cards import filter_timestamped_card_rows
from riskloom.scratch import materialize
from riskloom.sources.inputs import read_input

EXPOSURE_DAYS = 30


def find_common_purchase_points(
    card_txns: DataFrame, exposure_days: int = EXPOSURE_DAYS
) -> DataFrame:
    """Count the cards used legitimately at each merchant, and those defrauded soon afterwards.

    A card counts as defrauded if it was used there 1 to ``exposure_days`` days before its first
    fraud. ``lift`` is the merchant's defrauded-card rate divided by the rate across all merchants.
    """
    visits = (
        filter_timestamped_card_rows(card_txns)
        .filter("card_id IS NOT NULL AND is_fraud IN (0, 1)")
        .select("card_id", "merchant", col("ts").cast("date").alias("day"), "is_fraud")
        .distinct()
    )
    first_fraud_date = F.min(when(col("is_fraud") == 1, col("day"))).alias(
        "first_fraud"
    )
    in_exposure_window = datediff("first_fraud", "day").between(1, exposure_days)
    merchant_counts = materialize(
        with_group_aggregates(
            visits, ["card_id"], [first_fraud_date], spread_by=["merchant", "day"]
        )
        .filter("is_fraud = 0 AND merchant IS NOT NULL")
        .groupBy("merchant", "card_id")
        .agg(bool_or(in_exposure_window).alias("defrauded"))
        .groupBy("merchant")
        .agg(count("*").alias("cards"), count_if("defrauded").alias("defrauded_cards"))
    )
    baseline_rate = merchant_counts.agg(
        F.sum("defrauded_cards") / F.sum("cards")
    ).scalar()
    merchant_rate = col("defrauded_cards") / col("cards")
    return merchant_counts.withColumn("lift", try_divide(merchant_rate, baseline_rate))


@job
def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify merchants where cards were used unusually often shortly before their first fraud."""
    return find_common_purchase_points(read_input(spark, data_dir, "card_txns"))
