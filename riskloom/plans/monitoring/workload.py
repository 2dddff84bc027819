"""Analyst workload: daily alert volumes and review queue prioritization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    try_divide,
)

from riskloom.functions.numbers import total
from riskloom.functions.risk import is_alert, is_fraud, is_legit
from riskloom.jobs import job
from riskloom.operators.duplicates import top_n_per_group, deduplicate_by_max
from riskloom.operators.joins import null_safe_join, union_all
from riskloom.plans.monitoring.outcomes import deduplicate_scores
from riskloom.plans.upkeep.updates import merge_payment_updates
from riskloom.schemas import PAYMENT_KEY
from riskloom.scratch import materialize
from riskloom.sources.inputs import read_input

DAILY_CAPACITY = 20
SCORE_ORDER = ("scored_at", "model_version")


def compute_alert_trend(score_log: DataFrame) -> DataFrame:
    """Compute gap-filled daily totals and a 7-day alert rate per model version and source."""
    series_keys = ["model_version", "source_tag"]
    aggregations = {
        "payments": count("*"),
        "alerts": count_if(is_alert()),
        "alert_amount": total(col("amount"), where=is_alert()),
    }
    active_days = (
        deduplicate_scores(
            score_log, "source_tag", "amount", "fraud_probability", "prediction"
        )
        .groupBy(*series_keys, col("ts").cast("date").alias("busy_day"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )

    # Each series now has at most one row per day. Zero-fill the gap after each active day.
    series_window = Window.partitionBy(*series_keys)
    next_active_day = lead("busy_day").over(series_window.orderBy("busy_day"))
    fill_end_date = coalesce(date_sub(next_active_day, 1), "busy_day")
    gap_filled = (
        active_days.withColumn("until", fill_end_date)
        .withColumn(
            "days_later", explode(sequence(lit(0), datediff("until", "busy_day")))
        )
        .selectExpr(
            *series_keys,
            "date_add(busy_day, days_later) AS txn_date",
            *(f"if(days_later = 0, {name}, 0) AS {name}" for name in aggregations),
        )
    )
    window_7d = series_window.orderBy("txn_date").rowsBetween(-6, Window.currentRow)
    alert_rate_7d = try_divide(
        F.sum("alerts").over(window_7d) * 100, F.sum("payments").over(window_7d)
    )
    return gap_filled.withColumn("alert_rate_7d_pct", alert_rate_7d)


def build_daily_review_queue(
    score_log: DataFrame, capacity: int = DAILY_CAPACITY
) -> DataFrame:
    """Return each day's top ``capacity`` payments by expected loss, using their latest score."""
    output_columns = [
        *PAYMENT_KEY,
        "model_version",
        "amount",
        "fraud_probability",
        "expected_loss",
    ]
    latest_scores = deduplicate_by_max(score_log, PAYMENT_KEY, SCORE_ORDER).withColumns(
        {
            "txn_date": col("ts").cast("date"),
            "expected_loss": col("fraud_probability") * col("amount"),
        }
    )
    order_by = [desc("expected_loss"), asc_nulls_last("transaction_id"), "ts"]
    queue = top_n_per_group(
        latest_scores.filter("expected_loss > 0"), ["txn_date"], order_by, capacity
    )
    return queue.select("txn_date", "place", *output_columns)


def evaluate_review_queue(
    queue: DataFrame, payments: DataFrame, capacity: int = DAILY_CAPACITY
) -> DataFrame:
    """Summarize the outcomes of queued payments and the fraud loss they cover, per day.

    ``best_loss`` is the maximum loss a queue of the same capacity could cover given the labels.
    """
    queued_keys = materialize(queue.select(*PAYMENT_KEY, lit(True).alias("picked")))
    txn_date = col("ts").cast("date").alias("txn_date")
    is_queued = col("picked")
    loss = greatest("amount", lit(0.0))
    outcomes = materialize(
        null_safe_join(payments, queued_keys, PAYMENT_KEY, "left")
        .filter(isnotnull("ts") & (is_queued | is_fraud()))
        .select(txn_date, is_queued, "fraud_label", loss.alias("loss"))
    )
    frauds = outcomes.filter(is_fraud())
    loss = col("loss")
    largest_frauds = top_n_per_group(frauds, ["txn_date"], [loss.desc()], capacity)
    union_inputs = [
        outcomes,
        queued_keys.select(txn_date, is_queued.alias("pick")),
        largest_frauds.select("txn_date", loss.alias("large_loss")),
    ]
    true_positives, false_positives = (
        count_if(is_queued & label) for label in (is_fraud(), is_legit())
    )
    aggregations = {
        "picks": count("pick"),
        "confirmed": true_positives,
        "false_alarms": false_positives,
        "unresolved": count("pick") - true_positives - false_positives,
        "frauds": count_if(is_fraud()),
        "caught_loss": total(loss, where=is_queued & is_fraud()),
        "best_loss": total(col("large_loss")),
        "total_loss": total(loss, where=is_fraud()),
    }
    grouped_by_date = union_all(union_inputs).groupBy("txn_date")
    # Floating-point sums depend on order, so clamp to keep caught_loss <= best_loss <= total_loss.
    return (
        grouped_by_date.agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("best_loss", least("best_loss", "total_loss"))
        .withColumn("caught_loss", least("caught_loss", "best_loss"))
    )


@job
def daily_alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of scored payments and alerts, with a trailing 7-day alert rate."""
    return compute_alert_trend(read_input(spark, data_dir, "score_log"))


@job
def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each day's top 20 payments by expected loss."""
    return build_daily_review_queue(read_input(spark, data_dir, "score_log"))


@job
def review_queue_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the daily review queue against updated labels: frauds found and loss covered."""
    history, updates = (
        read_input(spark, data_dir, name) for name in ("txn_history", "txn_updates")
    )
    return evaluate_review_queue(
        daily_review_queue(spark, data_dir), merge_payment_updates(history, updates)
    )
