"""Streaming job runner with exactly-once table writes."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.scratch import materialize, create_scratch_folder, scratch_scope
from riskloom.sources.changes import ChangeTable
from riskloom.sources.storage import Location
from riskloom.sources.versions import VersionProperties, Versioned


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch of a streaming query. A retry has the same number and rows."""

    query_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.query_id[:8]}.{self.number}"

    @property
    def marks(self) -> VersionProperties:
        """Version properties to commit with the batch's rows to mark the batch as processed."""
        return {self.query_id: self.number}

    def is_due(self, table: Versioned) -> bool:
        """Return whether this batch has yet to be committed to the table."""
        last_committed = table.mark(self.query_id)
        return last_committed is None or last_committed < self.number


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one root directory.

    Restart it with the same root to resume from the checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "stream")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame, where filter pushdown and stateful operators apply."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update the tables with a prepared micro-batch. Scratch data is released afterwards."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or else ``availableNow``."""
        checkpoint = (
            Location(self.spark, self.root) / f"checkpoints/{type(self).__name__}"
        )

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads((checkpoint / "metadata").read_text())["id"]
            with scratch_scope():
                # Materialize once and in full, even on a retry, so that the state store commits.
                # Use the job's session, since the stream's may have adaptive execution disabled.
                self.apply(materialize(batch_df, self.spark), Batch(query_id, batch_id))

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(apply_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint.path).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: str | StructType, resolve: Callable, **table_options
    ) -> ChangeTable:
        return ChangeTable(
            self.spark, f"{self.root}/{name}", schema, resolve, **table_options
        )
