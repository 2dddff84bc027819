"""Streaming trailing-hour payment counts per grid cell."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.functions.clock import seconds_to_timestamp
from riskloom.jobs import job
from riskloom.operators.trailing import SECOND, with_trailing_sums
from riskloom.operators.velocity import CELL, VELOCITY_HORIZON, cell_and_second_columns
from riskloom.sources.changes import ChangeTable
from riskloom.streaming.replay import replay_input
from riskloom.streaming.runner import Batch, StreamJob

_KEYS = (*CELL, SECOND)
_COUNTS_SCHEMA = f"lat_grid double, long_grid double, {SECOND} long, payments long"


class VelocityStream(StreamJob):
    """Counts a stream of payments per grid cell and second.

    Trailing sums are computed on read, so a late payment updates the following hour by appending
    a single row.
    """

    @cached_property
    def counts(self) -> ChangeTable:
        return self._table(
            "cell_counts", _COUNTS_SCHEMA, _sum_counts, keys=_KEYS, time_column=None
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("ts IS NOT NULL")
            .withColumns(cell_and_second_columns())
            .select(*_KEYS)
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.counts.append(
            _sum_counts(batch_df.withColumn("payments", lit(1))), batch.name
        )

    def result(self) -> DataFrame:
        sum_specs = {"tx_velocity": ("payments", VELOCITY_HORIZON)}
        return with_trailing_sums(self.counts.read(), CELL, sum_specs).select(
            *CELL,
            seconds_to_timestamp(col(SECOND)).alias("at_second"),
            "payments",
            "tx_velocity",
        )


@job
def stream_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the transaction history into per-cell trailing-hour counts."""
    velocity_job = VelocityStream(spark, output_dir)
    return velocity_job.catch_up(replay_input(velocity_job, data_dir, "txn_history"))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEYS).agg(F.sum("payments").alias("payments"))
