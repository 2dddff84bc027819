"""Metrics for how well each model ranks fraudulent payments above legitimate ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    try_divide,
)

from riskloom.functions.clock import month_start
from riskloom.functions.numbers import to_int_hundredths, total
from riskloom.functions.risk import is_fraud
from riskloom.jobs import job
from riskloom.models.metrics import compute_roc_auc, aggregate_by_score
from riskloom.operators.ordered import number_rows, scan_groups
from riskloom.plans.monitoring.outcomes import SCORE_KEY, read_outcomes

# Candidate costs for an analyst to review one flagged payment.
REVIEW_COSTS = (5, 25, 100, 500)

_VERSION_KEY = ["model_version"]


def compute_operating_points(outcomes: DataFrame) -> DataFrame:
    """Compute metrics per model version for flagging scores at or above each threshold."""
    score_totals = aggregate_by_score(
        outcomes, _VERSION_KEY, caught=total(col("amount"), where=is_fraud())
    )
    running_totals = scan_groups(
        score_totals,
        _VERSION_KEY,
        ["fraud_probability"],
        descending=True,
        sums=["frauds", "legit", "caught"],
    )
    return running_totals.selectExpr(
        "model_version",
        "fraud_probability AS threshold",
        "frauds_so_far AS tp",
        "legit_so_far AS fp",
        "try_divide(frauds_so_far, frauds_so_far + legit_so_far) AS alert_precision",
        "try_divide(frauds_so_far, frauds_total) AS recall",
        "try_divide(legit_so_far, legit_total) AS false_alarm_rate",
        "caught_so_far AS fraud_amount_caught",
    )


def find_best_thresholds(
    outcomes: DataFrame, review_costs: Sequence[int] = REVIEW_COSTS
) -> DataFrame:
    """Find the threshold that maximizes net savings for each model version and review cost.

    Net savings are the flagged fraud amount minus the total review cost, and are negative if no
    threshold breaks even. Ties go to the highest threshold. Amounts are summed in integer cents
    so that floating-point error cannot break a tie.
    """
    fraud_cents = total(to_int_hundredths(col("amount")), where=is_fraud())
    score_totals = aggregate_by_score(outcomes, _VERSION_KEY, cents=fraud_cents)
    running_totals = scan_groups(
        score_totals,
        _VERSION_KEY,
        ["fraud_probability"],
        descending=True,
        sums=["frauds", "legit", "cents"],
    )
    candidate_expr = """struct(
        cents_so_far - 100L * review_cost * (frauds_so_far + legit_so_far) AS saved_cents,
        fraud_probability AS threshold, frauds_so_far AS tp, legit_so_far AS fp)"""
    return (
        running_totals.withColumn("review_cost", explode(lit(list(review_costs))))
        .groupBy("model_version", "review_cost")
        .agg(expr(f"max({candidate_expr})").alias("best"))
        .select("model_version", "review_cost", "best.*")
    )


def compute_decile_gains(outcomes: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift per model version and decile, highest scores first."""
    order_by = [desc("fraud_probability"), asc_nulls_last("transaction_id"), "ts"]
    ranked = number_rows(
        outcomes.select(*SCORE_KEY, "fraud_probability", "fraud_label"),
        _VERSION_KEY,
        order_by,
    )
    decile = expr("int(10 * (row_no - 1) div group_rows + 1)").alias("decile")
    deciles = ranked.groupBy("model_version", decile).agg(
        count("*").alias("payments"),
        count_if(is_fraud()).alias("frauds"),
        F.min("fraud_probability").alias("min_probability"),
    )
    version_window = Window.partitionBy("model_version")
    total_frauds = F.sum("frauds").over(version_window)
    total_payments = F.sum("payments").over(version_window)
    cumulative_frauds = F.sum("frauds").over(version_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "captured_share": try_divide(cumulative_frauds, total_frauds),
            "lift": try_divide(
                col("frauds") / col("payments"), total_frauds / total_payments
            ),
        }
    )


@job
def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model version."""
    return compute_roc_auc(
        read_outcomes(spark, data_dir, "fraud_probability"), _VERSION_KEY
    )


@job
def approximate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per model version, source and month.

    Scores are grouped by distinct value, so there is no binning error even when a segment's
    scores are tightly clustered.
    """
    outcomes = read_outcomes(spark, data_dir, "fraud_probability")
    monthly = outcomes.withColumn("month_start", month_start(col("ts")))
    return compute_roc_auc(monthly, ["model_version", "source_tag", "month_start"])


@job
def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for choosing an alert threshold."""
    return compute_operating_points(
        read_outcomes(spark, data_dir, "fraud_probability", "amount")
    )


@job
def threshold_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold that maximizes net savings for each candidate review cost."""
    return find_best_thresholds(
        read_outcomes(spark, data_dir, "fraud_probability", "amount")
    )


@job
def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much fraud is captured in each score decile."""
    return compute_decile_gains(read_outcomes(spark, data_dir, "fraud_probability"))
