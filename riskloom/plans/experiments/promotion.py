"""Champion/challenger retraining on corrected labels, promoting only a better model."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.functions.clock import before
from riskloom.jobs import job
from riskloom.models.fitting import fit, score
from riskloom.models.metrics import (
    CONFUSION_COUNTS,
    WEIGHTED_METRICS,
    evaluate,
    format_metric_report,
    build_metric_report,
)
from riskloom.operators.joins import union_all
from riskloom.operators.sampling import count_classes, fixed_copies, repeat_rows
from riskloom.plans.experiments.selection import materialize_labelled_examples
from riskloom.plans.features.inputs import HOLDOUT_START
from riskloom.plans.lakehouse.gold import with_features
from riskloom.plans.upkeep.updates import merge_payment_updates
from riskloom.scratch import materialize
from riskloom.session import concurrently, create_small_df
from riskloom.sources.inputs import read_input
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.model_store import ModelStore

log = logging.getLogger(__name__)

CHAMPION, CHALLENGER = "champion", "challenger"
CUTOFFS = {CHAMPION: date(2018, 10, 1), CHALLENGER: HOLDOUT_START}


def train_as_of(
    store: ModelStore,
    payments: DataFrame,
    updates: DataFrame,
    cutoff: date,
    holdout: DataFrame,
) -> DataFrame:
    """Fit a forest on data known before ``cutoff``, save and reload it, and return a metrics row."""
    snapshot_df = merge_payment_updates(
        payments, updates.filter(before(cutoff, "received_at"))
    )
    examples = materialize_labelled_examples(
        with_features(materialize(snapshot_df.filter(before(cutoff))))
    )
    legit_count, fraud_count = count_classes(examples)
    store.save(fit(repeat_rows(examples, fixed_copies())))
    metrics_df = evaluate(score(store.load(), holdout)).withColumns(
        {
            "cutoff": lit(cutoff),
            "train_rows": lit(legit_count + fraud_count).cast("long"),
            "train_frauds": lit(fraud_count).cast("long"),
            "auc": when(lit(legit_count > 0 and fraud_count > 0), col("auc")),
        }
    )
    return create_small_df(store.spark, [metrics_df.first()], metrics_df.schema)


def run_champion_challenger(
    lake: Lakehouse, payments: DataFrame, updates: DataFrame
) -> DataFrame:
    """Evaluate the champion and challenger on the same holdout set and serve the better model."""
    stores = {
        CHAMPION: lake.model,
        CHALLENGER: ModelStore(lake.spark, f"{lake.root}/{CHALLENGER}"),
    }
    corrected_df = with_features(materialize(merge_payment_updates(payments, updates)))
    holdout = materialize_labelled_examples(corrected_df.filter(~before(HOLDOUT_START)))
    train_tasks = [
        partial(train_as_of, store, payments, updates, CUTOFFS[name], holdout)
        for name, store in stores.items()
    ]
    evaluations = dict(zip(stores, concurrently(lake.spark, train_tasks), strict=True))
    for name, metrics_df in evaluations.items():
        log.info(
            "The %s:\n%s", name, format_metric_report(build_metric_report(metrics_df))
        )

    aucs = {
        name: df.fillna({"auc": -1}).first().auc for name, df in evaluations.items()
    }
    winner = CHALLENGER if aucs[CHALLENGER] > aucs[CHAMPION] else CHAMPION
    if winner == CHALLENGER:
        lake.model.save(stores[CHALLENGER].load())
    comparison_table = lake.table("contest")
    comparison_table.replace(
        union_all(
            df.withColumn("model", lit(name)) for name, df in evaluations.items()
        ).select(
            *("model", "cutoff", "train_rows", "train_frauds"),
            (col("frauds") + col("legit")).alias("test_rows"),
            col("frauds").alias("test_frauds"),
            *(*CONFUSION_COUNTS, *WEIGHTED_METRICS, "auc"),
            (col("model") == winner).alias("is_serving"),
        )
    )
    return comparison_table.read()


@job
def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on corrected labels and promote the new model only if its ROC AUC is higher."""
    history_df, updates_df = (
        read_input(spark, data_dir, name) for name in ("txn_history", "txn_updates")
    )
    return run_champion_challenger(Lakehouse(spark, output_dir), history_df, updates_df)
