"""Compute classification metrics for any number of models or segments in one pass.

Input rows must have a ``fraud_label`` of 0 or 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string, least, when

from riskloom.functions.numbers import total
from riskloom.functions.risk import is_fraud, is_legit
from riskloom.operators.ordered import scan_groups

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
_METRIC_NAMES = ("precision", "recall", "f1")
WEIGHTED_METRICS = tuple(f"weighted_{metric}" for metric in _METRIC_NAMES)
FRAUD_METRICS = tuple(f"fraud_{metric}" for metric in _METRIC_NAMES)


def confusion_counts() -> dict[str, Column]:
    """Return confusion matrix aggregates for ``prediction``, with fraud as the positive class."""
    flagged = col("prediction") == 1
    fraud = is_fraud()
    legit = is_legit()
    conditions = (flagged & fraud, flagged & legit, ~flagged & fraud, ~flagged & legit)
    return dict(zip(CONFUSION_COUNTS, map(count_if, conditions), strict=True))


def with_class_metrics(counts_df: DataFrame) -> DataFrame:
    """Add precision, recall and F1, both weighted by class support and for the fraud class alone.

    A per-class metric is 0 if its denominator is 0. Weighted averages are null if all counts are 0.
    """

    def build_class_exprs(tp_col: str, fp_col: str, fn_col: str) -> list[str]:
        error_terms = (fp_col, fn_col, f"({fp_col} + {fn_col}) / 2")
        return [
            f"coalesce(try_divide({tp_col}, {tp_col} + {term}), 0d)"
            for term in error_terms
        ]

    fraud_exprs = build_class_exprs("tp", "fp", "fn")
    legit_exprs = build_class_exprs("tn", "fn", "fp")
    weighted_exprs = [
        f"try_divide({fraud_expr} * (tp + fn) + {legit_expr} * (tn + fp), tp + fp + fn + tn)"
        for fraud_expr, legit_expr in zip(fraud_exprs, legit_exprs, strict=True)
    ]
    metric_exprs = zip(
        WEIGHTED_METRICS + FRAUD_METRICS, weighted_exprs + fraud_exprs, strict=True
    )
    return counts_df.withColumns({name: F.expr(expr) for name, expr in metric_exprs})


def aggregate_by_score(
    scored: DataFrame, group_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute ``frauds``, ``legit`` and any extra aggregates per group and distinct probability."""
    aggs = {"frauds": count_if(is_fraud()), "legit": count_if(is_legit()), **extra_aggs}
    return scored.groupBy(*group_cols, "fraud_probability").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )


def compute_roc_auc(
    scored: DataFrame, group_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute ``frauds``, ``legit`` and the exact ``auc`` per group. AUC is null if a class is absent.

    AUC is the fraction of (fraud, legit) pairs ranked correctly, with ties counting as half.
    ``extra_aggs`` must be additive (e.g. counts) and are computed in the same pass.
    """
    score_counts_df = aggregate_by_score(scored, group_cols, **extra_aggs)
    cumulative_df = scan_groups(
        score_counts_df, group_cols, ["fraud_probability"], sums=["legit"]
    )
    concordant_pairs = "sum(frauds * (legit_so_far - legit / 2))"
    return cumulative_df.groupBy(*group_cols).agg(
        *(total(col(name)).alias(name) for name in ("frauds", "legit", *extra_aggs)),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(frauds)) * sum(legit))"
        ).alias("auc"),
    )


def evaluate(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and ROC AUC per group."""
    return with_class_metrics(compute_roc_auc(scored, group_cols, **confusion_counts()))


def build_metric_report(evaluation_df: DataFrame) -> DataFrame:
    """Unpivot an evaluation to one row per ``metric``, with its ``value`` or a ``problem`` message."""
    metrics = [*WEIGHTED_METRICS, *FRAUD_METRICS, "auc"]
    is_test_empty = col("frauds") + col("legit") == 0
    single_class_split = when(least("frauds", "legit") == 0, "test").otherwise(
        "training"
    )
    problem = when(is_test_empty, "there are no test rows").when(
        col("value").isNull(),
        format_string("the %s rows hold only one class", single_class_split),
    )
    return evaluation_df.unpivot(
        ["frauds", "legit"], metrics, "metric", "value"
    ).select(
        "metric",
        when(~is_test_empty, col("value")).alias("value"),
        problem.alias("problem"),
    )


def format_metric_report(report_df: DataFrame) -> str:
    """Format :func:`build_metric_report` output as text, with four-decimal values or failure reasons."""
    return "\n".join(
        f"{metric:20} {f'failed: {problem}' if problem else f'{value:.4f}'}"
        for metric, value, problem in report_df.collect()
    )
