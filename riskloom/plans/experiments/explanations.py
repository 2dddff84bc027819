"""Feature attributions that explain fraud alerts to analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.risk import is_alert
from riskloom.jobs import job
from riskloom.models.attribution import BASE_PROBABILITY_COL, attribute_scores
from riskloom.models.fitting import MODEL_FEATURES, score
from riskloom.plans.lakehouse.gold import build_gold_lakehouse
from riskloom.plans.lakehouse.training import write_model
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.model_store import ModelStore


def alert_reasons(store: ModelStore, features_df: DataFrame) -> DataFrame:
    """Return one row per alerted payment and feature, with ``place`` 1 for the top contributor.

    ``contribution`` is the feature's signed effect on the probability. A payment's eight
    contributions plus ``base_probability`` sum to its ``fraud_probability``.
    """
    model = store.load()
    scored_df = score(
        model, features_df.select(*PAYMENT_KEY, "source_tag", *MODEL_FEATURES)
    )
    alerts_df = scored_df.filter(is_alert()).drop("prediction").distinct()
    attributions_df = attribute_scores(store, model, alerts_df)
    reason_structs = ", ".join(
        f"struct(-pushes['{name}'] AS pull, '{name}' AS feature, string({name}) AS value)"
        for name in MODEL_FEATURES
    )
    ranked_df = attributions_df.selectExpr(
        "*", f"posexplode(sort_array(array({reason_structs}))) AS (n, reason)"
    )
    return ranked_df.select(
        *PAYMENT_KEY,
        "source_tag",
        "fraud_probability",
        BASE_PROBABILITY_COL,
        (col("n") + 1).alias("place"),
        "reason.feature",
        col("reason.value").alias("feature_value"),
        (-col("reason.pull")).alias("contribution"),
    )


@job
def explain_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the random forest on the feeds and explain each alert it raises on the Gold table."""
    lake = build_gold_lakehouse(spark, data_dir, output_dir)
    write_model(lake)
    return alert_reasons(lake.model, lake.gold.read())
