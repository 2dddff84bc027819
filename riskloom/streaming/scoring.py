"""Streaming fraud scoring of card payments."""

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from riskloom.functions.risk import is_alert
from riskloom.jobs import job
from riskloom.models.fitting import score
from riskloom.operators.duplicates import deduplicate_by_max
from riskloom.operators.joins import null_safe_join, union_all
from riskloom.operators.sieve import apply_bloom_filter
from riskloom.operators.velocity import (
    VELOCITY_HORIZON,
    get_payments_near_changes,
    with_velocity,
)
from riskloom.plans.experiments.holdout import train_and_save_history_model
from riskloom.plans.lakehouse.gold import with_row_features
from riskloom.plans.lakehouse.silver import DEDUP_ORDER, fill_nulls, harmonise
from riskloom.schemas import PAYMENT_KEY, PAYMENTS, SCORES
from riskloom.scratch import materialize
from riskloom.sources.changes import REVISION, ChangeTable, last_revisions
from riskloom.sources.feeds import CARD
from riskloom.sources.lakehouse import Lakehouse
from riskloom.streaming.replay import replay_input
from riskloom.streaming.runner import Batch, StreamJob

_SCORED_PAYMENTS_SCHEMA = (
    StructType(list(PAYMENTS.fields))
    .add("tx_velocity", "long")
    .add("fraud_probability", "double")
    .add("prediction", "double")
    .add(REVISION, "integer")
)
_ALERTS_SCHEMA = StructType(list(SCORES.fields)).add(REVISION, "integer")


class ScoringStream(StreamJob):
    """Incrementally maintains scores and alerts that match batch scoring of the full card feed.

    A late or resent payment changes the velocity of later payments in its grid cell, so those are
    rescored. All other scores are unchanged.
    """

    def __init__(
        self, spark: SparkSession, model: PipelineModel, root: str | None = None
    ):
        super().__init__(spark, root)
        self.model = model

    @cached_property
    def scores(self) -> ChangeTable:
        return self._table("card_scores", _SCORED_PAYMENTS_SCHEMA, last_revisions)

    @cached_property
    def alerts(self) -> ChangeTable:
        return self._table("card_alerts", _ALERTS_SCHEMA, _get_active_alerts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return fill_nulls(harmonise({CARD: stream})).filter("ts IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.scores.has(batch.name):
            return
        days = self.scores.days_near(batch_df, VELOCITY_HORIZON)
        existing = self.scores.entries(days).select(*PAYMENTS.names)
        affected = with_velocity(
            materialize(_get_affected_payments(existing, batch_df))
        ).filter("affected")
        rescored = score(self.model, with_row_features(affected))
        versioned = rescored.withColumn(REVISION, lit(self.scores.load_count()))
        new_scores = materialize(versioned.select(*_SCORED_PAYMENTS_SCHEMA.names))
        active_alert_keys = materialize(self.alerts.read(days).select(*PAYMENT_KEY))
        candidates_to_clear = apply_bloom_filter(
            new_scores.filter(~is_alert()), active_alert_keys, PAYMENT_KEY
        )
        cleared_alerts = null_safe_join(
            candidates_to_clear, active_alert_keys, PAYMENT_KEY, "left_semi"
        )
        # Write scores last: until they are committed, a retry rescores the same payments.
        self.alerts.append(
            new_scores.filter(is_alert()).union(cleared_alerts), batch.name
        )
        self.scores.append(new_scores, batch.name)

    def result(self) -> DataFrame:
        output_cols = (
            "amount",
            "fraud_label",
            "tx_velocity",
            "fraud_probability",
            "prediction",
        )
        return self.scores.read().select(
            *PAYMENT_KEY, *output_cols, is_alert().alias("is_alert")
        )


@job
def stream_score_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the card feed as a stream, first training a model on the history if none is saved."""
    lake = Lakehouse(spark, output_dir)
    if lake.model.latest() is None:
        train_and_save_history_model(lake, data_dir)
    scorer = ScoringStream(spark, lake.model.load(), lake.root)
    return scorer.catch_up(replay_input(scorer, data_dir, CARD.table))


def _get_active_alerts(scores: DataFrame) -> DataFrame:
    return last_revisions(scores).filter(is_alert())


def _get_affected_payments(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the current version of payments near each incoming row's old or new cell and time.

    ``existing`` includes superseded rows. It is only scanned: just the few nearby rows are shuffled
    and deduplicated. Keys are matched by hash, since an extra row from a collision changes no score.
    """

    def lookup_existing_rows(payments: DataFrame) -> DataFrame:
        key_hash = xxhash64(*PAYMENT_KEY)
        lookup_keys = payments.select(key_hash.alias("_key")).distinct()
        return apply_bloom_filter(existing, payments, PAYMENT_KEY).join(
            lookup_keys, key_hash == col("_key"), "left_semi"
        )

    previous_versions = materialize(lookup_existing_rows(incoming))
    nearby = materialize(
        get_payments_near_changes(existing, union_all([incoming, previous_versions]))
    )
    # Ties go to the row flagged as nearby. A null flag means the current version is out of range.
    candidates = union_all(
        [
            incoming.withColumn("affected", lit(True)),
            nearby,
            lookup_existing_rows(nearby),
        ]
    )
    deduplicated = deduplicate_by_max(
        candidates, PAYMENT_KEY, [*DEDUP_ORDER, "affected"]
    )
    return deduplicated.filter("affected IS NOT NULL")
