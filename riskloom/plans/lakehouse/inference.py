"""Schema inference: typed Bronze tables for deliveries without a declared schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.jobs import job
from riskloom.operators.joins import union_all
from riskloom.plans.lakehouse.bronze import (
    METADATA_COLUMNS,
    Layouts,
    column_names,
    restore_landing,
    write_bronze,
)
from riskloom.plans.quality.columns import describe_columns
from riskloom.plans.quality.delivery_checks import infer_column_types
from riskloom.scratch import materialize
from riskloom.session import setting
from riskloom.sources.deliveries import LandingZone, extract_file_records
from riskloom.sources.feeds import FEEDS, Feed
from riskloom.sources.lakehouse import Lakehouse

_STORAGE_TYPE_OVERRIDES = {"timestamp": "timestamp_ntz"}


def write_typed_bronze(lake: Lakehouse, landing: LandingZone) -> DataFrame:
    """Overwrite Bronze using the files' header names and inferred types that fit all values.

    Returns a description of every stored column. Header names that differ only in case remain
    separate columns; such a table must be read with ``spark.sql.caseSensitive`` enabled.
    """

    def describe_feed(feed: Feed) -> DataFrame:
        columns_df = describe_columns(lake.bronze[feed].read()).drop("total")
        source_columns_df = columns_df.filter(
            ~col("column_name").isin(*METADATA_COLUMNS)
        )
        return source_columns_df.select(lit(feed.source_tag).alias("source_tag"), "*")

    with setting(lake.spark, "spark.sql.caseSensitive", "true"):
        write_bronze(lake, landing, choose_layouts=partial(_infer_layouts, landing))
        return materialize(union_all(map(describe_feed, FEEDS)))


@job
def ingest_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived deliveries into Bronze with inferred types, and describe each column."""
    lake = Lakehouse(spark, output_dir)
    return write_typed_bronze(lake, restore_landing(lake, data_dir))


def _infer_layouts(landing: LandingZone, headers: DataFrame) -> Layouts:
    inferred = sorted(
        infer_column_types(
            extract_file_records(landing.lines(), headers), headers
        ).collect()
    )

    def build_layout(feed: Feed) -> dict[str, str]:
        types = {
            name: type_name
            for tag, name, type_name, *_ in inferred
            if tag == feed.source_tag
        }
        return {
            name: _STORAGE_TYPE_OVERRIDES.get(types[name], types[name])
            for name in column_names(types, str)
        }

    return {feed: build_layout(feed) for feed in FEEDS}
