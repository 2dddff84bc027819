"""Drift detection for model scores and input features."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    first,
    lit,
    log,
    zip_with,
)

from riskloom.functions.clock import month_start
from riskloom.functions.risk import PROBABILITY_BINS, probability_bin
from riskloom.jobs import job
from riskloom.models.fitting import has_complete_features
from riskloom.operators.joins import union_all
from riskloom.operators.ordered import scan_groups
from riskloom.plans.features.inputs import (
    featured_feeds,
    featured_history,
    unpivot_features,
)
from riskloom.plans.lakehouse.silver import read_and_clean_feeds
from riskloom.plans.monitoring.outcomes import deduplicate_scores
from riskloom.session import concurrently
from riskloom.sources.inputs import read_input

# Pseudocount added to every bin so that empty bins have a non-zero proportion.
_SMOOTHING = 0.5


def compute_monthly_psi(score_log: DataFrame) -> DataFrame:
    """Compute each model version's monthly population stability index against its first month."""
    month_key = ["model_version", "month_start"]
    binned_df = (
        deduplicate_scores(score_log, "fraud_probability")
        .withColumns({"month_start": month_start(col("ts")), "bin": probability_bin()})
        .groupBy(*month_key, "bin")
        .agg(count("*").alias("scores"), F.sum("fraud_probability").alias("mass"))
    )
    smoothed_total = f"(sum(scores) + {_SMOOTHING * PROBABILITY_BINS}d)"
    bin_proportions = [
        F.expr(
            f"(sum(if(bin = {bin_index}, scores, 0)) + {_SMOOTHING}d) / {smoothed_total}"
        )
        for bin_index in range(PROBABILITY_BINS)
    ]
    monthly_df = binned_df.groupBy(*month_key).agg(
        F.sum("scores").alias("payments"),
        (F.sum("mass") / F.sum("scores")).alias("mean_probability"),
        array(*bin_proportions).alias("shares"),
    )
    version_window = Window.partitionBy("model_version").orderBy("month_start")
    psi = _population_stability_index("shares", "first_shares").alias("psi")
    return monthly_df.withColumn(
        "first_shares", first("shares").over(version_window)
    ).select(*month_key, "payments", "mean_probability", psi)


def compute_distribution_shift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    segment_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Compute both datasets' counts, means and exact Kolmogorov-Smirnov distance per segment."""
    combined_df = union_all(
        df.select(*segment_cols, value_col, lit(is_new).alias("is_new"))
        for df, is_new in ((baseline_df, False), (current_df, True))
    )
    value_counts_df = combined_df.groupBy(*segment_cols, value_col).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    metric_exprs = {
        "old_rows": "sum(old)",
        "new_rows": "sum(new)",
        "old_mean": f"try_divide(sum({value_col} * old), sum(old))",
        "new_mean": f"try_divide(sum({value_col} * new), sum(new))",
        "ks_distance": (
            "max(abs(try_divide(old_so_far, old_total) - try_divide(new_so_far, new_total)))"
        ),
    }
    return (
        scan_groups(value_counts_df, segment_cols, [value_col], sums=["old", "new"])
        .groupBy(*segment_cols)
        .agg(*(F.expr(expr).alias(name) for name, expr in metric_exprs.items()))
    )


@job
def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's monthly score drift relative to its first month."""
    return compute_monthly_psi(read_input(spark, data_dir, "score_log"))


@job
def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amounts in the new feeds with history, showing new or missing transaction types."""
    baseline_df = read_input(spark, data_dir, "txn_history")
    current_df = read_and_clean_feeds(spark, data_dir)
    return compute_distribution_shift(
        baseline_df, current_df, ["source_tag", "transaction_type"], "amount"
    )


@job
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the history and the new feeds for each source."""
    load_tasks = [
        partial(load_features, spark, data_dir)
        for load_features in (featured_history, featured_feeds)
    ]
    baseline_df, current_df = (
        unpivot_features(features_df.filter(has_complete_features()), "source_tag")
        for features_df in concurrently(spark, load_tasks)
    )
    return compute_distribution_shift(
        baseline_df, current_df, ["source_tag", "feature"], "value"
    )


def _population_stability_index(current_col: str, baseline_col: str) -> Column:
    terms = zip_with(
        current_col,
        baseline_col,
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
