"""Per-source models using features outside the common schema, compared with the shared model."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.jobs import job
from riskloom.models.fitting import (
    MODEL_FEATURES,
    fit,
    get_fit_parallelism,
    score,
    usable,
)
from riskloom.models.metrics import compute_roc_auc
from riskloom.operators.hot_keys import HotKeys
from riskloom.operators.joins import null_safe_join, union_all
from riskloom.operators.sampling import (
    TEST,
    TRAIN,
    count_classes,
    poisson_copies,
    repeat_rows,
)
from riskloom.plans.experiments.holdout import fit_oversampled, assign_split
from riskloom.plans.features.cards import compute_spend_history
from riskloom.plans.features.recipients import compute_recipient_activity
from riskloom.plans.lakehouse.gold import with_features
from riskloom.plans.lakehouse.silver import FeedFrames, clean, harmonise, read_feeds
from riskloom.schemas import MEASUREMENTS, PAYMENT_KEY
from riskloom.scratch import materialize
from riskloom.session import concurrently
from riskloom.sources.feeds import ANON, CARD, WALLET, Feed
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.model_store import ModelStore

log = logging.getLogger(__name__)

_BALANCE_COLUMNS = ("old_balance", "new_balance")
SOURCE_FEATURES = {
    CARD: ("prior_count", "prior_mean", "prior_max", "seconds_since_last"),
    ANON: MEASUREMENTS,
    WALLET: (*_BALANCE_COLUMNS, "payments_24h", "senders_24h", "cents_24h"),
}
# Feed columns needed for these features. They stay with the row retained by deduplication.
_PASSTHROUGH_COLUMNS = {
    CARD: ("card_id",),
    ANON: MEASUREMENTS,
    WALLET: (*_BALANCE_COLUMNS, "name_dest", "step"),
}
_OUTPUT_COLUMNS = (*PAYMENT_KEY, "amount", "source_tag", "fraud_label", "subset")
_COMMON_COLUMNS = tuple(dict.fromkeys((*_OUTPUT_COLUMNS, *MODEL_FEATURES)))
_PROBABILITY_COLUMNS = ("shared_probability", "own_probability")


def train_per_source(lake: Lakehouse, feeds: FeedFrames) -> DataFrame:
    """Save a model per source and return each usable payment with both models' probabilities.

    The test ROC AUC for each source and model is logged and written to ``source_metrics``.
    """
    examples = _materialize_examples(lake.spark, feeds)
    shared_model, source_models = _fit_models(lake, examples)
    scored_df = materialize(
        union_all(
            map(
                partial(_score_with_both_models, shared_model),
                source_models,
                examples.values(),
            )
        )
    )
    test_scores_df = scored_df.filter(col("subset") == TEST).unpivot(
        ["source_tag", "fraud_label"],
        list(_PROBABILITY_COLUMNS),
        "model",
        "fraud_probability",
    )
    metrics_table = lake.table("source_metrics")
    metrics_table.replace(compute_roc_auc(test_scores_df, ["source_tag", "model"]))
    for row in sorted(metrics_table.read().collect()):
        log.info("Test ROC area of %s on %s: %s", row.model, row.source_tag, row.auc)
    return scored_df


@job
def train_source_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a shared random forest, plus one per source with its raw and historical features."""
    return train_per_source(Lakehouse(spark, output_dir), read_feeds(spark, data_dir))


def _materialize_examples(
    spark: SparkSession, feeds: FeedFrames
) -> dict[Feed, DataFrame]:
    """Materialize each source's usable payments with only the output and feature columns."""
    features_df = with_features(
        _materialize_silver(spark, feeds), kept=[feed.name for feed in feeds]
    )
    split_df = usable(features_df).withColumn("subset", assign_split())

    def materialize_source(feed: Feed) -> DataFrame:
        source_df = split_df.filter(col("source_tag") == feed.source_tag)
        enriched_df = _with_history_features(
            source_df.select(*_COMMON_COLUMNS, f"{feed.name}.*"), feed, feeds[feed]
        )
        return materialize(enriched_df.select(*_COMMON_COLUMNS, *SOURCE_FEATURES[feed]))

    examples = concurrently(
        spark, [partial(materialize_source, feed) for feed in feeds]
    )
    return dict(zip(feeds, examples, strict=True))


def _materialize_silver(spark: SparkSession, feeds: FeedFrames) -> DataFrame:
    """Materialize the Silver rows with their passthrough columns.

    Cleaning never compares anonymised rows with rows from other sources. Materializing them
    separately avoids storing null measurement columns for every other payment.
    """
    anon_feeds = {feed: df for feed, df in feeds.items() if feed is ANON}
    other_feeds = {feed: df for feed, df in feeds.items() if feed is not ANON}
    cleaned_dfs = [
        clean(harmonise(group, _PASSTHROUGH_COLUMNS))
        for group in (other_feeds, anon_feeds)
        if group
    ]
    return union_all(
        concurrently(spark, [partial(materialize, df) for df in cleaned_dfs])
    )


def _with_history_features(
    examples: DataFrame, feed: Feed, rows: DataFrame
) -> DataFrame:
    if feed is CARD:
        spend_history_df = compute_spend_history(rows).withColumnRenamed(
            "trans_num", "transaction_id"
        )
        return null_safe_join(
            examples, spend_history_df.drop("amount"), ["card_id", *PAYMENT_KEY], "left"
        )
    if feed is WALLET:
        hot_keys = HotKeys(rows, ["name_dest", "step"])
        return hot_keys.join(
            examples, compute_recipient_activity(rows), PAYMENT_KEY, "left"
        )
    return examples


def _fit_models(
    lake: Lakehouse, examples: Mapping[Feed, DataFrame]
) -> tuple[PipelineModel, list[PipelineModel | None]]:
    """Fit the shared and per-source models. The latter total as many rows as the shared fit."""
    train_dfs = {
        feed: df.filter(col("subset") == TRAIN) for feed, df in examples.items()
    }
    pooled_df = union_all(df.select(*_COMMON_COLUMNS) for df in train_dfs.values())
    source_tasks = [
        partial(_fit_source_model, lake, *source) for source in train_dfs.items()
    ]
    fit_tasks = [
        partial(fit_oversampled, pooled_df),
        partial(concurrently, lake.spark, source_tasks),
    ]
    shared_model, source_models = concurrently(
        lake.spark, fit_tasks, get_fit_parallelism(lake.spark, pooled_df.count())
    )
    return shared_model, source_models


def _fit_source_model(
    lake: Lakehouse, feed: Feed, training: DataFrame
) -> PipelineModel | None:
    """Fit, save and reload a source's model. Return ``None`` if either class is missing."""
    if not all(count_classes(training)):
        return None
    store = ModelStore(lake.spark, f"{lake.root}/model_{feed.name}")
    store.save(
        fit(
            repeat_rows(training, poisson_copies()),
            optional_inputs=SOURCE_FEATURES[feed],
        )
    )
    return store.load()


def _score_with_both_models(
    shared: PipelineModel, own: PipelineModel | None, rows: DataFrame
) -> DataFrame:
    """Score a source's payments with both models in one pass. A missing model yields nulls."""
    for name, model in zip(_PROBABILITY_COLUMNS, (shared, own), strict=True):
        if model is None:
            rows = rows.withColumn(name, lit(None).cast("double"))
        else:
            rows = score(model, rows).withColumnRenamed("fraud_probability", name)
            rows = rows.drop("prediction")
    return rows.select(*_OUTPUT_COLUMNS, *_PROBABILITY_COLUMNS)
