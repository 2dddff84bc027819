"""The fraud dashboard: a banner of summary metrics and four panels, per model version.

Each is aggregated in Spark, so a front end only has to render it. Panels adapt to the actual schema
of their inputs and raise ``MissingColumnsError`` if a required column is missing.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc,
    format_number,
    format_string,
    lit,
    rint,
)

from riskloom.functions.numbers import total
from riskloom.functions.risk import is_alert
from riskloom.jobs import job
from riskloom.operators.duplicates import top_n_per_group
from riskloom.operators.hot_keys import HotKeys
from riskloom.operators.joins import union_all
from riskloom.operators.ordered import number_rows
from riskloom.schemas import PAYMENT_KEY
from riskloom.session import create_small_df
from riskloom.sources.inputs import MissingColumnsError, read_as_found, require_columns

log = logging.getLogger(__name__)

TOP_ALERTS = 100
ALERT_LIST_COLUMNS = (
    "transaction_id",
    "ts",
    "amount",
    "transaction_type",
    "fraud_probability",
)

# Common coordinate column names, in priority order. Matching whole pairs avoids mixing locations.
COORDINATE_PAIRS = (
    ("lat", "lon"),
    ("lat", "long"),
    ("lat", "lng"),
    ("latitude", "longitude"),
    ("merch_lat", "merch_long"),
)
_MAP_POINTS_SCHEMA = "model_version int, transaction_id string, ts timestamp_ntz, latitude double, longitude double"

# All columns that any panel may read.
PAYMENT_COLUMNS = {*PAYMENT_KEY, "amount", "transaction_type"}.union(*COORDINATE_PAIRS)
SCORE_COLUMNS = {*ALERT_LIST_COLUMNS, "model_version", "prediction"}


def filter_alerts(scores: DataFrame) -> DataFrame:
    return require_columns(
        scores, "of scores", "prediction", "fraud_probability"
    ).filter(is_alert())


def banner(payments: DataFrame, scores: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return total and distinct score and alert counts, the alert rate and total payment volume."""
    keys = ("model_version", *PAYMENT_KEY)
    inputs = {"scores": scores, "alerts": alerts}
    tagged = union_all(
        require_columns(df, f"of {name}", *keys).select(*keys, lit(1).alias(name))
        for name, df in inputs.items()
    )
    per_payment = tagged.groupBy(*keys).agg(
        *(count(name).alias(name) for name in inputs)
    )
    amount = col("amount") if "amount" in payments.columns else lit(0.0)
    return (
        per_payment.groupBy("model_version")
        .agg(
            F.sum("scores").alias("scored_rows"),
            F.sum("alerts").alias("alert_rows"),
            (F.sum("alerts") * 100 / F.sum("scores")).alias("alert_rate_pct"),
            count("*").alias("scored_payments"),
            count_if(col("alerts") > 0).alias("alert_payments"),
        )
        .withColumn("total_volume", payments.agg(total(amount)).scalar())
    )


def format_banner(metrics: DataFrame) -> DataFrame:
    """Format the banner's headline metrics as display strings."""
    return metrics.select(
        "model_version",
        format_number("scored_rows", 0).alias("scored_rows"),
        format_number("alert_rows", 0).alias("alert_rows"),
        format_string("%.4f%%", "alert_rate_pct").alias("alert_rate"),
        concat(lit("$"), format_number("total_volume", 2)).alias("total_volume"),
    )


def map_points(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the coordinates of every payment whose id raised an alert, once per model version."""
    pairs = [pair for pair in COORDINATE_PAIRS if set(pair) <= set(payments.columns)]
    if not pairs:
        raise MissingColumnsError("The table of payments has no coordinate columns.")
    require_columns(payments, "of payments", *PAYMENT_KEY)
    require_columns(alerts, "of alerts", "model_version", "transaction_id")
    locations = payments.select(*PAYMENT_KEY, *pairs[0]).toDF(
        *PAYMENT_KEY, "latitude", "longitude"
    )
    locations = locations.dropna(subset=["transaction_id", "latitude", "longitude"])
    alert_keys = alerts.select("model_version", "transaction_id").distinct()
    points = HotKeys(locations, ["transaction_id"]).join(
        locations, alert_keys, spread_by=["ts"]
    )
    return points.select("model_version", *locations.columns)


def probability_histogram(scores: DataFrame) -> DataFrame:
    """Count scores by fraud probability, binned to the nearest 0.1 (rounding half to even)."""
    require_columns(scores, "of scores", "model_version", "fraud_probability")
    bin_index = rint(col("fraud_probability") * 10).cast("int").alias("tenth")
    label = format_string("Prob %.1f", col("tenth") / 10).alias("bin_label")
    counts = scores.groupBy("model_version", bin_index).agg(count("*").alias("n_rows"))
    return counts.filter("tenth IS NOT NULL").select(
        "model_version", "tenth", label, "n_rows"
    )


def type_volumes(payments: DataFrame) -> DataFrame:
    """Return payment count and volume per transaction type, ranked by volume rounded to cents."""
    require_columns(payments, "of payments", "transaction_type", "amount")
    volumes = (
        payments.filter("transaction_type IS NOT NULL")
        .groupBy("transaction_type")
        .agg(count("*").alias("payments"), F.sum("amount").alias("volume"))
    )
    ranked = number_rows(volumes, [], [F.round("volume", 2).desc(), "transaction_type"])
    return ranked.select(*volumes.columns, col("row_no").cast("int").alias("place"))


def alert_list(alerts: DataFrame, length: int = TOP_ALERTS) -> DataFrame:
    """Return each model version's top alerts by probability, with the available display columns."""
    require_columns(alerts, "of alerts", "model_version", "fraud_probability")
    display_cols = [column for column in ALERT_LIST_COLUMNS if column in alerts.columns]
    tiebreakers = [
        asc_nulls_last(column) for column in PAYMENT_KEY if column in display_cols
    ]
    ranked = top_n_per_group(
        alerts, ["model_version"], [desc("fraud_probability"), *tiebreakers], length
    )
    return ranked.select("model_version", "place", *display_cols)


@job
def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map points: the cardholder location of each payment whose id raised an alert."""
    alerts = filter_alerts(read_as_found(spark, data_dir, "score_log"))
    try:
        return map_points(read_as_found(spark, data_dir, "txn_history"), alerts)
    except MissingColumnsError as exc:
        log.warning("The map stays empty. %s", exc)
        return create_small_df(spark, [], _MAP_POINTS_SCHEMA)


@job
def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of fraud probabilities for each model version."""
    return probability_histogram(read_as_found(spark, data_dir, "score_log"))


@job
def volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transaction types by total payment amount."""
    return type_volumes(read_as_found(spark, data_dir, "txn_history"))


@job
def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 alerts by fraud probability for each model version."""
    return alert_list(filter_alerts(read_as_found(spark, data_dir, "score_log")))
