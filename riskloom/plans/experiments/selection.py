"""Model selection: cross-validation, backtests and comparisons on the payment history.

Features are computed once and materialized. Each experiment fits its models concurrently and
evaluates all their holdout scores in a single pass.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if

from riskloom.functions.clock import before, month_start
from riskloom.functions.risk import is_alert, is_fraud
from riskloom.jobs import job
from riskloom.models.attribution import get_feature_importances
from riskloom.models.fitting import (
    MODEL_FEATURES,
    WEIGHT_COL,
    boosted_trees,
    fit,
    forest,
    logistic,
    usable,
)
from riskloom.models.metrics import confusion_counts
from riskloom.models.trials import Trial, run_trials
from riskloom.operators.sampling import (
    count_classes,
    class_weight,
    fixed_copies,
    fold,
    repeat_rows,
)
from riskloom.plans.features.inputs import HOLDOUT_START, featured_history
from riskloom.schemas import PAYMENT_KEY
from riskloom.scratch import materialize
from riskloom.session import create_small_df
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.model_store import ModelStore

FOLDS = 3
# The (number of trees, max depth) combinations for the grid search.
FOREST_PARAM_GRID = ((30, 5), (30, 8), (50, 5), (50, 8))


def materialize_labelled_examples(features_df: DataFrame) -> DataFrame:
    """Materialize the key, label and feature columns of the usable rows for reuse."""
    return materialize(
        usable(features_df).select(*PAYMENT_KEY, "fraud_label", *MODEL_FEATURES)
    )


def cross_validate(
    examples: DataFrame,
    store: ModelStore,
    param_grid: Sequence[tuple[int, int]] = FOREST_PARAM_GRID,
) -> DataFrame:
    """Evaluate each parameter set on the same folds, then refit the best on all rows and save it."""
    spark = examples.sparkSession
    fold_col = fold(["transaction_id"], FOLDS)
    trials = [
        Trial(
            {(params, n): forest(*params) for params in param_grid},
            _oversample(examples.filter(fold_col != n)),
            examples.filter(fold_col == n),
        )
        for n in range(FOLDS)
    ]
    results = run_trials(spark, trials)
    fold_counts = _count_per_split(examples, fold_col)

    def get_fold_auc(params: tuple[int, int], test_fold: int) -> float | None:
        train_rows, train_frauds = _sum_split_counts(
            [row for row in fold_counts if row.part != test_fold]
        )
        return (
            results[params, test_fold]["auc"] if 0 < train_frauds < train_rows else None
        )

    fold_aucs = {
        params: [get_fold_auc(params, n) for n in range(FOLDS)] for params in param_grid
    }
    mean_aucs = {params: _mean(aucs) for params, aucs in fold_aucs.items()}
    best_params = min(
        param_grid, key=lambda p: (mean_aucs[p] is None, -(mean_aucs[p] or 0.0), p)
    )
    store.save(fit(_oversample(examples), forest(*best_params)))

    row_count, _ = _sum_split_counts(fold_counts)
    return create_small_df(
        spark,
        [
            (*p, row_count, fold_aucs[p], mean_aucs[p], p == best_params)
            for p in param_grid
        ],
        "num_trees int, max_depth int, n_rows long, fold_aucs array<double>, mean_auc double, "
        "is_best boolean",
    )


def backtest(examples: DataFrame) -> DataFrame:
    """Backtest on each month after the first, training on all preceding months."""
    spark = examples.sparkSession
    month_col = month_start(col("ts"))
    monthly_counts = _count_per_split(examples, month_col)
    trials = [
        Trial(
            {month: forest()},
            _oversample(examples.filter(before(month))),
            examples.filter(month_col == month),
        )
        for month, _, _ in monthly_counts[1:]
    ]
    results = run_trials(
        spark,
        trials,
        alerts=count_if(is_alert()),
        caught=count_if(is_alert() & is_fraud()),
    )

    def build_report_row(train_months: list[Row], test_month: Row) -> tuple:
        result = results[test_month.part]
        train_rows, train_frauds = _sum_split_counts(train_months)
        auc = result["auc"] if 0 < train_frauds < train_rows else None
        return (
            test_month.part,
            train_rows,
            train_frauds,
            *test_month[1:],
            result["alerts"],
            result["caught"],
            auc,
        )

    return create_small_df(
        spark,
        [
            build_report_row(monthly_counts[:n], monthly_counts[n])
            for n in range(1, len(monthly_counts))
        ],
        "month_start date, train_rows long, train_frauds long, test_rows long, test_frauds long, "
        "alerts long, caught long, auc double",
    )


def compare_models(
    examples: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Compare three classifiers and three class-balancing methods on one out-of-time holdout."""
    spark = examples.sparkSession
    is_train = before(holdout_start)
    train_df = examples.filter(is_train)
    holdout_df = examples.filter(~is_train)
    train_counts = count_classes(train_df)
    test_counts = count_classes(holdout_df)
    weighted_df = train_df.withColumn(WEIGHT_COL, class_weight(*train_counts))
    oversample_estimators = {
        ("forest", "oversample"): forest(),
        ("boosted_trees", "oversample"): boosted_trees(),
        ("logistic", "oversample"): logistic(),
    }
    trials = [
        Trial(oversample_estimators, _oversample(train_df), holdout_df),
        Trial({("forest", "none"): forest()}, train_df, holdout_df),
        Trial({("forest", "weights"): forest(weighted=True)}, weighted_df, holdout_df),
    ]
    results = run_trials(spark, trials, **confusion_counts())
    counts = (sum(train_counts), sum(test_counts), test_counts[1])
    return create_small_df(
        spark,
        [
            (
                *key,
                *counts,
                result["tp"],
                result["fp"],
                result["auc"] if all(train_counts) else None,
            )
            for key, result in results.items()
        ],
        "learner string, balancing string, train_rows long, test_rows long, test_frauds long, "
        "tp long, fp long, auc double",
    )


def rank_feature_importances(examples: DataFrame) -> DataFrame:
    """Fit the random forest on all examples and rank the eight features by importance."""
    importances = get_feature_importances(fit(_oversample(examples)))
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    return create_small_df(
        examples.sparkSession,
        [(name, importances[name], rank) for rank, name in enumerate(ranking, start=1)],
        "feature string, importance double, place int",
    )


@job
def tune_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the number of trees and max depth by cross-validation and save the best model."""
    examples = materialize_labelled_examples(featured_history(spark, data_dir))
    return cross_validate(examples, Lakehouse(spark, output_dir).model)


@job
def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining on the payment history."""
    return backtest(materialize_labelled_examples(featured_history(spark, data_dir)))


@job
def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest to other classifiers, and oversampling to weighting and no balancing."""
    return compare_models(
        materialize_labelled_examples(featured_history(spark, data_dir))
    )


@job
def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the importance of each of the random forest's eight features."""
    return rank_feature_importances(
        materialize_labelled_examples(featured_history(spark, data_dir))
    )


def _oversample(examples: DataFrame) -> DataFrame:
    return repeat_rows(examples, fixed_copies())


def _count_per_split(examples: DataFrame, split_col: Column) -> list[Row]:
    """Collect row and fraud counts per split (a fold or a month), in ascending split order."""
    counts_df = examples.groupBy(split_col.alias("part")).agg(
        count("*").alias("rows"), count_if(is_fraud()).alias("frauds")
    )
    return sorted(counts_df.collect())


def _sum_split_counts(split_counts: Sequence[Row]) -> tuple[int, int]:
    return sum(split.rows for split in split_counts), sum(
        split.frauds for split in split_counts
    )


def _mean(values: Iterable[float | None]) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None
