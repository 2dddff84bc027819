"""Temporal and geographic fraud patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from riskloom.functions.clock import calendar_features
from riskloom.functions.geo import home_to_merchant_km, tile_index
from riskloom.functions.numbers import total
from riskloom.functions.risk import is_alert, is_fraud, label_counts
from riskloom.jobs import job
from riskloom.operators.joins import null_safe_join
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.inputs import read_input

DISTANCE_BOUNDARIES_KM = (1, 10, 100, 1000)


def aggregate_risk_by_time_of_week(payments: DataFrame) -> DataFrame:
    """Aggregate payment counts, fraud counts and total amount by source, day of week and hour."""
    with_calendar = payments.withColumns(calendar_features(col("ts")))
    grouped = with_calendar.groupBy(
        "source_tag", "day_of_week", "hour_of_day", "is_weekend"
    )
    return grouped.agg(*label_counts(), F.sum("amount").alias("volume"))


def aggregate_risk_by_distance(payments: DataFrame) -> DataFrame:
    """Count payments and fraud by source and distance bucket. Null distances go in ``unknown``."""
    distance_km = col("km")
    bucket = when(distance_km.isNull(), "unknown")
    for upper_bound in DISTANCE_BOUNDARIES_KM:
        bucket = bucket.when(distance_km < upper_bound, f"under_{upper_bound}")
    bucket = bucket.otherwise(f"from_{DISTANCE_BOUNDARIES_KM[-1]}")
    return (
        payments.withColumn("km", home_to_merchant_km())
        .groupBy("source_tag", bucket.alias("band"))
        .agg(*label_counts(), avg(distance_km).alias("mean_km"))
    )


def aggregate_alerts_by_tile(payments: DataFrame, score_log: DataFrame) -> DataFrame:
    """Count payments, alerts and confirmed alerts for each home-location tile with an alert."""
    alert_keys = score_log.filter(is_alert()).select(*PAYMENT_KEY).distinct()
    geolocated = payments.dropna(subset=["lat", "lon"])
    has_alert = col("alerted")
    return (
        null_safe_join(
            geolocated, alert_keys.withColumn("alerted", lit(True)), PAYMENT_KEY, "left"
        )
        .groupBy(
            tile_index(col("lat")).alias("tile_lat"),
            tile_index(col("lon")).alias("tile_lon"),
        )
        .agg(
            count("*").alias("payments"),
            count_if(has_alert).alias("alerts"),
            count_if(has_alert & is_fraud()).alias("confirmed"),
            (count_if(has_alert) / count("*")).alias("alert_rate"),
            total(col("amount"), where=has_alert).alias("alert_amount"),
        )
        .filter("alerts > 0")
    )


@job
def calendar_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments and fraud by source, day of week and hour."""
    return aggregate_risk_by_time_of_week(read_input(spark, data_dir, "txn_history"))


@job
def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how fraud varies with the distance from home to merchant."""
    return aggregate_risk_by_distance(read_input(spark, data_dir, "txn_history"))


@job
def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by map tile, since there are too many points to plot individually."""
    history = read_input(spark, data_dir, "txn_history")
    return aggregate_alerts_by_tile(history, read_input(spark, data_dir, "score_log"))
