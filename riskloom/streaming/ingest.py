"""Streaming ingestion of CSV deliveries into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.jobs import job
from riskloom.plans.lakehouse.bronze import build_load_report, validate_and_route_lines
from riskloom.scratch import materialize
from riskloom.session import create_small_df
from riskloom.sources.deliveries import LandingZone
from riskloom.sources.feeds import FEEDS
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.tables import Rows, Table
from riskloom.streaming.replay import replay_landing
from riskloom.streaming.runner import Batch, StreamJob

_TOTALS_SCHEMA = (
    "rows_loaded long, rows_quarantined long, amount_total double, fraud_rows long"
)
_DECLARED_SCHEMAS = {feed: dict.fromkeys(feed.headings, "string") for feed in FEEDS}


class BronzeStream(StreamJob):
    """Appends lines from ``LandingZone.line_stream`` to Bronze or quarantine, exactly once.

    Each source keeps its declared schema; any extra columns in a file go to ``other_fields``.
    """

    def __init__(self, lake: Lakehouse, landing: LandingZone):
        super().__init__(lake.spark, lake.root)
        self.lake = lake
        self.landing = landing

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        def append_once(table: Table, new_rows: Rows) -> None:
            if batch.is_due(table):
                table.append(new_rows, batch.marks)

        headers = materialize(
            self.lake.without_withdrawn(self.landing.headers(batch_df))
        )
        validate_and_route_lines(
            self.lake, batch_df, headers, _DECLARED_SCHEMAS, append_once
        )
        append_once(self.lake.deliveries, headers)

    def result(self) -> DataFrame:
        """Return the non-empty file count and the load and quarantine totals per source."""
        empty_summary = create_small_df(
            self.spark, [], f"source_tag string, files long, {_TOTALS_SCHEMA}"
        )
        if self.lake.deliveries.latest() is None:
            return empty_summary
        return (
            build_load_report(self.lake)
            .filter("rows_loaded + rows_quarantined > 0")
            .groupBy("source_tag")
            .agg(
                count("*").alias("files"),
                *(F.sum(c).alias(c) for c in empty_summary.columns[2:]),
            )
        )


@job
def stream_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the archived CSV deliveries into Bronze, one batch of files at a time."""
    lake = Lakehouse(spark, output_dir)
    for landing in replay_landing(spark, data_dir, lake.root):
        ingestion = BronzeStream(lake, landing)
        # Use one micro-batch per replay batch so that all parts of a large delivery load together.
        ingestion.start(landing.line_stream(batch_bytes=None)).awaitTermination()
    return ingestion.result()
