"""Classification metrics for predictions and alerts, and pairwise comparison of model versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    grouping,
    sort_array,
    struct,
    when,
)

from riskloom.functions.numbers import total
from riskloom.functions.risk import is_alert, is_fraud, is_labelled, is_legit
from riskloom.jobs import job
from riskloom.models.metrics import confusion_counts, with_class_metrics
from riskloom.operators.joins import union_all
from riskloom.plans.monitoring.outcomes import read_outcomes
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.inputs import read_input


def compute_prediction_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute confusion counts and weighted and fraud-only precision, recall and F1 per version."""
    counts = [count.alias(name) for name, count in confusion_counts().items()]
    return with_class_metrics(outcomes.groupBy("model_version").agg(*counts))


def count_errors_by_segment(outcomes: DataFrame) -> DataFrame:
    """Count caught and missed fraud and false positives by source and type, source, and overall."""
    alert = is_alert()
    measures = {
        "payments": F.count("*"),
        "caught": count_if(is_fraud() & alert),
        "missed": count_if(is_fraud() & ~alert),
        "false_alarms": count_if(is_legit() & alert),
        "missed_amount": total(col("amount"), where=is_fraud() & ~alert),
    }
    segment_cols = ["model_version", "source_tag", "transaction_type"]
    segment_df = outcomes.groupBy(*segment_cols).agg(
        *(m.alias(name) for name, m in measures.items())
    )
    grain = when(grouping("source_tag") == 1, "all")
    grain = grain.when(grouping("transaction_type") == 1, "source").otherwise("type")
    return (
        segment_df.groupingSets(
            [segment_cols, segment_cols[:2], segment_cols[:1]], *segment_cols
        )
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("model_version", "grain", "source_tag", "transaction_type", *measures)
    )


def compare_version_alerts(payments: DataFrame, score_log: DataFrame) -> DataFrame:
    """For each pair of model versions, count the payments alerted on by both, one or neither.

    A single shuffle groups each payment's label with its scores. Scores are deduplicated before
    the shuffle, so a payment has at most one score per version.
    """
    score_struct = struct(
        col("model_version").alias("version"),
        col("fraud_probability").alias("probability"),
        is_alert().alias("alerts"),
    )
    scores_and_labels_df = union_all(
        [
            score_log.select(*PAYMENT_KEY, score_struct.alias("verdict")),
            payments.filter(is_labelled()).select(*PAYMENT_KEY, "fraud_label"),
        ]
    )
    per_payment_df = scores_and_labels_df.groupBy(*PAYMENT_KEY).agg(
        sort_array(collect_set("verdict")).alias("verdicts"),
        F.max("fraud_label").alias("fraud_label"),
    )
    outcome_expr = """CASE WHEN a.alerts THEN if(b.alerts, 'both', 'only_a')
                      ELSE if(b.alerts, 'only_b', 'neither') END AS outcome"""
    return (
        per_payment_df.selectExpr("*", "posexplode(verdicts) AS (place, a)")
        .selectExpr("*", "explode(slice(verdicts, place + 2, size(verdicts))) AS b")
        .selectExpr(
            "*", "a.version AS version_a", "b.version AS version_b", outcome_expr
        )
        .groupBy("version_a", "version_b", "outcome")
        .agg(
            F.count("*").alias("payments"),
            count_if(is_fraud()).alias("frauds"),
            count_if(is_legit()).alias("legit"),
            expr("avg(abs(a.probability - b.probability))").alias("mean_abs_gap"),
        )
    )


@job
def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's predictions against the labels."""
    return compute_prediction_metrics(read_outcomes(spark, data_dir, "prediction"))


@job
def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's true positives and errors by source and type, with subtotals."""
    return count_errors_by_segment(
        read_outcomes(spark, data_dir, "fraud_probability", "prediction")
    )


@job
def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts gained or lost by switching model versions, and how many are fraud."""
    history_df = read_input(spark, data_dir, "txn_history")
    return compare_version_alerts(history_df, read_input(spark, data_dir, "score_log"))
