"""Comparison of model alerts with rule-based baselines, including what each adds to the other."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, hour, inline, lit, struct, try_divide

from riskloom.functions.geo import home_to_merchant_km
from riskloom.functions.risk import is_alert, is_fraud, outlier_flag
from riskloom.jobs import job
from riskloom.plans.monitoring.outcomes import read_outcomes

FAR_FROM_HOME_KM = 500
NIGHT_END_HOUR = 5


def get_baseline_rules() -> dict[str, Column]:
    """Return simple heuristic rules that require no model."""
    return {
        "outlier_amount": outlier_flag() == 1,
        "far_from_home": home_to_merchant_km() > FAR_FROM_HOME_KM,
        "at_night": hour("ts") < NIGHT_END_HOUR,
    }


def compare_rules_to_alerts(
    outcomes: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Compute each rule's counts, precision and recall on the payments each model version scored.

    The version's own alerts are reported as the rule ``model_alert``. ``added_catches`` counts the
    frauds that a rule flags and the version missed. All rules are evaluated in one aggregation.
    """
    rule_counts = [
        struct(
            lit(name).alias("rule"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & is_fraud()).alias("caught"),
            count_if(is_flagged & is_fraud() & ~is_alert()).alias("added_catches"),
        )
        for name, is_flagged in {"model_alert": is_alert(), **rules}.items()
    ]
    return (
        outcomes.groupBy("model_version")
        .agg(count_if(is_fraud()).alias("frauds"), array(*rule_counts).alias("rules"))
        .select("model_version", inline("rules"), "frauds")
        .withColumn("flag_precision", try_divide("caught", "flagged"))
        .withColumn("recall", try_divide("caught", "frauds"))
    )


@job
def rule_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's alerts with baseline rules on amount, distance and time of day."""
    outcomes = read_outcomes(spark, data_dir, "fraud_probability", "prediction")
    return compare_rules_to_alerts(outcomes, get_baseline_rules())
