"""Gold layer: labelled payments with model features and the fraud class oversampled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from riskloom.functions.clock import calendar_features
from riskloom.functions.geo import home_to_merchant_km
from riskloom.functions.risk import is_fraud, is_labelled, is_legit, outlier_flag
from riskloom.jobs import job
from riskloom.operators.joins import union_all
from riskloom.operators.sampling import has_zero_copies, poisson_copies, repeat_rows
from riskloom.operators.velocity import VELOCITY_HORIZON, with_velocity
from riskloom.plans.lakehouse.settings import DEFAULTS, Settings
from riskloom.plans.lakehouse.silver import read_feeds, write_silver
from riskloom.schemas import GOLD
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.versions import VersionProperties


def with_row_features(payments: DataFrame) -> DataFrame:
    """Add the row-level features. A null distance defaults to 0."""
    features = calendar_features(col("ts"))
    features["card_merchant_dist"] = coalesce(home_to_merchant_km(), lit(0.0))
    if "is_outlier" not in payments.columns:
        features["is_outlier"] = outlier_flag()
    return payments.withColumns(features)


def with_features(
    payments: DataFrame,
    lookback_seconds: int = VELOCITY_HORIZON,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Compute the Gold columns. Pass all payments, as unlabelled ones also count for velocity."""
    return with_row_features(with_velocity(payments, lookback_seconds)).select(
        *GOLD.names, *kept
    )


def write_gold(
    lake: Lakehouse,
    settings: Settings = DEFAULTS,
    marks: VersionProperties | None = None,
) -> DataFrame:
    """Overwrite Gold's data and schema with one row per copy of each labelled Silver payment.

    Returns the few fraud rows that were sampled zero times, with their features.
    """
    labelled_df = with_features(lake.silver.read(), settings.velocity_seconds).filter(
        is_labelled()
    )
    copy_count = poisson_copies(settings.fraud_copies, settings.seed)
    lake.gold.replace(repeat_rows(labelled_df, copy_count), marks, replace_schema=True)
    return labelled_df.filter(has_zero_copies(settings.fraud_copies, settings.seed))


def build_gold_lakehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lakehouse:
    """Build Silver and Gold from the three feed tables."""
    lake = Lakehouse(spark, output_dir)
    write_silver(lake, read_feeds(spark, data_dir))
    write_gold(lake)
    return lake


@job
def build_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Silver and Gold, and return each labelled payment with its number of Gold copies."""
    lake = Lakehouse(spark, output_dir)
    write_silver(lake, read_feeds(spark, data_dir))
    unsampled_fraud_df = write_gold(lake)
    gold_df = lake.gold.read()
    # Only fraud rows are duplicated, so the legitimate majority can be counted without a shuffle.
    legit_df = gold_df.filter(is_legit()).withColumn("copies", lit(1).cast("long"))
    sampled_fraud_df = (
        gold_df.filter(is_fraud()).groupBy(*GOLD.names).agg(count("*").alias("copies"))
    )
    return union_all(
        [legit_df, sampled_fraud_df, unsampled_fraud_df.withColumn("copies", lit(0))]
    )
