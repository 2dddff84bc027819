"""Train multiple models and evaluate them all in one pass."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.models.fitting import (
    Learner,
    EmptyTrainingSetError,
    fit_models,
    get_fit_parallelism,
    score,
)
from riskloom.models.metrics import compute_roc_auc
from riskloom.operators.joins import union_all
from riskloom.session import concurrently

# Limit concurrency because each trial caches its training data on the executors.
MAX_CONCURRENT_TRIALS = 5

TrialMetrics = dict[str, float | None]


@dataclass(frozen=True)
class Trial:
    """Uniquely named learners with their training and holdout sets."""

    learners: Mapping[Hashable, Learner]
    training: DataFrame
    holdout: DataFrame


def run_trials(
    spark: SparkSession, trials: Sequence[Trial], **count_aggs: Column
) -> dict[Hashable, TrialMetrics]:
    """Return the holdout ``auc`` and requested holdout counts for each named learner.

    AUC is ``None`` if a learner has no usable training or holdout rows.
    """
    if not trials:
        return {}
    names = [name for trial in trials for name in trial.learners]
    fit_parallelism = get_fit_parallelism(
        spark, max(concurrently(spark, [t.training.count for t in trials]))
    )
    trial_parallelism = min(fit_parallelism, len(trials), MAX_CONCURRENT_TRIALS)

    def fit_and_score(trial: Trial) -> list[DataFrame]:
        learners = list(trial.learners.values())
        try:
            models = fit_models(
                trial.training, learners, at_once=fit_parallelism // trial_parallelism
            )
        except EmptyTrainingSetError:
            return []
        return [
            score(model, trial.holdout).select(
                lit(names.index(name)).alias("model"),
                "fraud_label",
                "fraud_probability",
                "prediction",
            )
            for name, model in zip(trial.learners, models, strict=True)
        ]

    scores_by_trial = concurrently(
        spark, [partial(fit_and_score, t) for t in trials], trial_parallelism
    )
    scored_dfs = [
        scored_df for trial_scores in scores_by_trial for scored_df in trial_scores
    ]
    results = {name: {"auc": None, **dict.fromkeys(count_aggs, 0)} for name in names}
    if scored_dfs:
        for row in compute_roc_auc(
            union_all(scored_dfs), ["model"], **count_aggs
        ).collect():
            results[names[row.model]] = row.asDict()
    return results
