"""Streaming detection of payment bursts per card using gap-based sessionization."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from riskloom.functions.numbers import nan_as_null
from riskloom.jobs import job
from riskloom.operators.joins import union_all
from riskloom.plans.features.cards import filter_timestamped_card_rows
from riskloom.sources.changes import ChangeTable
from riskloom.sources.tables import Table
from riskloom.streaming.replay import replay_input
from riskloom.streaming.runner import Batch, StreamJob

MAX_GAP_SECONDS = 600
MIN_BURST_PAYMENTS = 3

_GAP_INTERVAL = f"INTERVAL {MAX_GAP_SECONDS} SECONDS"
_NEAR_MIDNIGHT = f"date(first_ts - {_GAP_INTERVAL}) <> date(last_ts + {_GAP_INTERVAL})"
_IS_BURST = f"payments >= {MIN_BURST_PAYMENTS}"

_SESSIONS_SCHEMA = """card_id long, first_ts timestamp_ntz, last_ts timestamp_ntz, payments long,
    max_amount double"""
_CARD_PAYMENT_KEY = ("card_id", "trans_num", "ts")
_CARD_DAY_KEY = ("card_id", "txn_date")


class BurstStream(StreamJob):
    """Incrementally track card payment bursts, including open ones. A late payment may merge two.

    Each micro-batch sessionizes only its own payments. Sessions that overlap or fall within the
    maximum gap are merged on read, so no batch reads another's output. A busy card's session can
    span months, so sessions are merged per card and day first; only those near midnight, at most
    two per day, are then merged per card.
    """

    @cached_property
    def pieces(self) -> ChangeTable:
        schema = f"txn_date date, {_SESSIONS_SCHEMA}"
        return self._table(
            "daily_runs",
            schema,
            _build_daily_sessions,
            keys=_CARD_DAY_KEY,
            time_column=None,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate payments for counting, but keep all rows for the maximum amount."""
        card_txns = filter_timestamped_card_rows(stream).filter("card_id IS NOT NULL")
        unique_payments = (
            card_txns.select(*_CARD_PAYMENT_KEY)
            .dropDuplicates()
            .withColumn("payments", lit(1))
        )
        amounts = card_txns.select(
            *_CARD_PAYMENT_KEY, nan_as_null(col("amt")).alias("max_amount")
        )
        return union_all([unique_payments, amounts]).drop("trans_num")

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.pieces.append(
            _build_daily_sessions(_aggregate_per_second(rows)), batch.name
        )

    def result(self) -> DataFrame:
        return _build_bursts(self.pieces.read())


@job
def stream_card_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream card transactions and write sessions of three or more payments as bursts."""
    detector = BurstStream(spark, output_dir)
    bursts_table = Table(spark, f"{detector.root}/bursts")
    bursts_table.replace(
        detector.catch_up(replay_input(detector, data_dir, "card_txns"))
    )
    return bursts_table.read()


def _aggregate_per_second(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("card_id", col("ts").alias("first_ts"))
        .agg(
            count("payments").alias("payments"), F.max("max_amount").alias("max_amount")
        )
        .selectExpr("*", "first_ts AS last_ts", "date(first_ts) AS txn_date")
    )


def _build_daily_sessions(pieces: DataFrame) -> DataFrame:
    return _merge_sessions(pieces, _CARD_DAY_KEY)


def _build_bursts(pieces: DataFrame) -> DataFrame:
    overnight_sessions = _merge_sessions(pieces.filter(_NEAR_MIDNIGHT), ["card_id"])
    intraday_sessions = pieces.filter(f"NOT ({_NEAR_MIDNIGHT})").drop("txn_date")
    return intraday_sessions.unionByName(overnight_sessions).filter(_IS_BURST)


def _merge_sessions(pieces: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Merge partial sessions that overlap or are at most MAX_GAP_SECONDS apart."""
    window = Window.partitionBy(*partition_cols).orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_ts") > max_previous_end + expr(_GAP_INTERVAL)
    return (
        pieces.withColumn("after_gap", is_new_session)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("payments").alias("payments"),
            F.max("max_amount").alias("max_amount"),
        )
        .drop("run")
    )
