"""Streaming aggregation of the dashboard's headline KPIs over sliding windows."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.functions.clock import HOUR
from riskloom.functions.risk import is_alert
from riskloom.jobs import job
from riskloom.plans.monitoring.outcomes import SCORE_KEY
from riskloom.sources.changes import ChangeTable
from riskloom.streaming.replay import replay_input
from riskloom.streaming.runner import Batch, StreamJob

WINDOW_SECONDS, SLIDE_SECONDS = HOUR, HOUR // 4

_KPI_SCHEMA = """model_version int, window_start timestamp_ntz, payments long, alerts long,
    volume double"""
_WINDOW_KEY = ("model_version", "window_start")
_MEASURES = ("payments", "alerts", "volume")


class WindowKpiStream(StreamJob):
    """Deduplicates a stream of scores and aggregates them into sliding windows by payment time."""

    @cached_property
    def figures(self) -> ChangeTable:
        return self._table(
            "window_kpis", _KPI_SCHEMA, _sum_kpis, keys=_WINDOW_KEY, time_column=None
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        scores = stream.select(*SCORE_KEY, "amount", is_alert().alias("is_alert"))
        return scores.dropDuplicates(list(SCORE_KEY))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.figures.append(_sum_kpis(_expand_to_windows(batch_df)), batch.name)

    def result(self) -> DataFrame:
        return self.figures.read().selectExpr(
            "model_version",
            "window_start",
            "payments",
            "alerts",
            "100 * alerts / payments AS alert_rate_pct",
            "volume",
        )


@job
def stream_window_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the score log into KPIs per model version and one-hour sliding window."""
    kpi_job = WindowKpiStream(spark, output_dir)
    return kpi_job.catch_up(replay_input(kpi_job, data_dir, "score_log"))


def _expand_to_windows(scores: DataFrame) -> DataFrame:
    window = F.window("ts", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    return scores.select(
        "model_version",
        window["start"].alias("window_start"),
        lit(1).alias("payments"),
        col("is_alert").cast("long").alias("alerts"),
        col("amount").alias("volume"),
    )


def _sum_kpis(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
