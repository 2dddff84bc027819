"""Streaming jobs that track alerts as scores and chargebacks arrive."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from riskloom.functions.risk import is_alert, is_chargeback
from riskloom.jobs import job
from riskloom.plans.monitoring.workload import SCORE_ORDER
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.changes import ChangeTable
from riskloom.streaming.replay import replay_input
from riskloom.streaming.runner import Batch, StreamJob

CONFIRMATION_DAYS = 30

_LATEST_SCORE_COLUMNS = (*SCORE_ORDER, "fraud_probability", "amount", "is_open")
_ALERT_STATE_SCHEMA = """transaction_id string, ts timestamp_ntz, first_alert_at timestamp_ntz,
    scored_at timestamp_ntz, model_version int, fraud_probability double, amount double,
    is_open boolean"""

_MATCHES_SCHEMA = """update_id long, model_version int, transaction_id string, ts timestamp_ntz,
    scored_at timestamp_ntz, received_at timestamp_ntz, amount double, lead_seconds long"""


class AlertQueueStream(StreamJob):
    """Maintains one entry per alerted payment, and closes it when a newer score clears the alert.

    Payments without an alert are also tracked, since an older, alerting score may arrive late.
    """

    @cached_property
    def standings(self) -> ChangeTable:
        return self._table("alert_queue", _ALERT_STATE_SCHEMA, _merge_alert_states)

    def prepare(self, stream: DataFrame) -> DataFrame:
        first_alert_at = when(is_alert(), col("scored_at")).alias("first_alert_at")
        with_status = stream.withColumn("is_open", is_alert())
        return with_status.select(*PAYMENT_KEY, first_alert_at, *_LATEST_SCORE_COLUMNS)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self.standings.append(df, batch.name)

    def result(self) -> DataFrame:
        return (
            self.standings.read()
            .filter("first_alert_at IS NOT NULL")
            .selectExpr(
                *PAYMENT_KEY,
                "if(is_open, 'open', 'closed') AS status",
                "first_alert_at",
                "scored_at AS last_scored_at",
                "model_version",
                "fraud_probability",
                "amount",
            )
        )


class ChargebackMatchStream(StreamJob):
    """Stores the output of :func:`confirmed_alerts`, which is already deduplicated."""

    @cached_property
    def matches(self) -> ChangeTable:
        return self._table(
            "confirmed_alerts", _MATCHES_SCHEMA, lambda df: df, time_column=None
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self.matches.append(df, batch.name)

    def result(self) -> DataFrame:
        return self.matches.read()


def confirmed_alerts(scores: DataFrame, updates: DataFrame) -> DataFrame:
    """Join streaming alerts to chargebacks received up to ``CONFIRMATION_DAYS`` after scoring.

    Only alerts and chargebacks are kept as state, and either may arrive first.
    """
    alerts = scores.filter(is_alert()).select(
        *PAYMENT_KEY, "model_version", "scored_at"
    )
    chargebacks = updates.filter(is_chargeback()).select(
        *PAYMENT_KEY, "update_id", "received_at", "amount"
    )
    return (
        alerts.dropDuplicates()
        .join(chargebacks.dropDuplicates(), list(PAYMENT_KEY))
        .filter(
            f"received_at BETWEEN scored_at AND scored_at + INTERVAL {CONFIRMATION_DAYS} DAYS"
        )
        .selectExpr(
            *(
                "update_id",
                "model_version",
                *PAYMENT_KEY,
                "scored_at",
                "received_at",
                "amount",
            ),
            "bigint(received_at - scored_at) AS lead_seconds",
        )
    )


@job
def stream_alert_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the score log into the alert queue."""
    queue = AlertQueueStream(spark, output_dir)
    return queue.catch_up(replay_input(queue, data_dir, "score_log"))


@job
def stream_alert_chargebacks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream scores and updates to find alerts confirmed by a chargeback, with their lead times."""
    matcher = ChargebackMatchStream(spark, output_dir)
    scores, updates = map(
        partial(replay_input, matcher, data_dir), ("score_log", "txn_updates")
    )
    return matcher.catch_up(confirmed_alerts(scores, updates))


def _merge_alert_states(standings: DataFrame) -> DataFrame:
    merged = standings.groupBy(*PAYMENT_KEY).agg(
        F.min("first_alert_at").alias("first_alert_at"),
        F.max(struct(*_LATEST_SCORE_COLUMNS)).alias("latest"),
    )
    return merged.select(*PAYMENT_KEY, "first_alert_at", "latest.*")
