"""Streaming upserts into Silver from the three feeds."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import job
from riskloom.plans.lakehouse.silver import harmonise
from riskloom.plans.upkeep.loads import PaymentStore
from riskloom.session import concurrently
from riskloom.sources.feeds import FEEDS
from riskloom.streaming.replay import replay_input
from riskloom.streaming.runner import Batch, StreamJob


class SilverStream(StreamJob):
    """Upserts harmonised rows into Silver. A higher-ranked duplicate replaces the stored row."""

    @cached_property
    def store(self) -> PaymentStore:
        return PaymentStore(self.spark, f"{self.root}/silver")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.store.add_load(batch.name, batch_df)

    def result(self) -> DataFrame:
        return self.store.table.read()


@job
def stream_clean_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the three feeds into Silver, deduplicating across micro-batches."""
    silver_job = SilverStream(spark, output_dir)
    replay_tasks = [
        partial(replay_input, silver_job, data_dir, feed.table) for feed in FEEDS
    ]
    streams = dict(zip(FEEDS, concurrently(spark, replay_tasks), strict=True))
    return silver_job.catch_up(harmonise(streams))
