"""Bronze layer: raw records as strings, one table per source, and a quarantine for malformed lines.

Bronze does not validate values, so no delivered data is lost. Values are cast to their types when
they are loaded into Silver.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    count_if,
    explode,
    isnull,
    lit,
    transform,
    when,
)

from riskloom.functions.csv_fields import split_fields
from riskloom.functions.numbers import total
from riskloom.functions.parsing import parse_as
from riskloom.jobs import job
from riskloom.operators.joins import union_all
from riskloom.scratch import own_folder
from riskloom.session import concurrently
from riskloom.sources.archive import restore_files
from riskloom.sources.deliveries import (
    LandingZone,
    extract_file_records,
    malformed_reason,
)
from riskloom.sources.feeds import FEEDS, Feed
from riskloom.sources.inputs import input_state, read_input
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.storage import Location
from riskloom.sources.tables import Rows, Table, StagedRows
from riskloom.sources.versions import VersionProperties

METADATA_COLUMNS = ("other_fields", "file_path", "source_tag")
_VALIDATION_COLUMNS = ("_loaded", "_reason", "_line_text")

# Per feed, a mapping from each header name stored as a column to its type name.
Layouts = Mapping[Feed, Mapping[str, str]]


def validate_and_route_lines(
    lake: Lakehouse,
    lines: DataFrame,
    headers: DataFrame,
    layouts: Layouts,
    write_rows: Callable[[Table, Rows], None],
) -> None:
    """Validate each line once and call ``write_rows`` for each Bronze table and the quarantine.

    Each feed's files are read in a single pass and staged, partitioned by validation result. The
    partition of valid records is then moved into the feed's table without being rewritten.
    """
    with own_folder(Location(lake.spark, lake.root), "sorting") as staging_dir:

        def load_feed(feed: Feed) -> DataFrame:
            parsed_df = _parse_and_validate(lines, headers, feed, layouts[feed])
            feed_dir = staging_dir / feed.name
            parsed_df.write.partitionBy("_loaded", "source_tag").parquet(feed_dir.path)
            schema = parsed_df.drop(*_VALIDATION_COLUMNS).schema
            write_rows(lake.bronze[feed], StagedRows(feed_dir / "_loaded=yes", schema))
            malformed_df = lake.spark.read.schema(parsed_df.schema).parquet(
                feed_dir.path
            )
            return malformed_df.selectExpr(
                "file_path",
                "source_tag",
                "_reason AS reason",
                "_line_text AS line_text",
            )

        malformed_dfs = concurrently(
            lake.spark, [partial(load_feed, feed) for feed in layouts]
        )
        write_rows(lake.quarantine, union_all(malformed_dfs))


def write_bronze(
    lake: Lakehouse,
    landing: LandingZone,
    marks: VersionProperties | None = None,
    choose_layouts: Callable[[DataFrame], Layouts] | None = None,
) -> None:
    """Overwrite the Bronze tables and the quarantine with the contents of the landing zone.

    ``choose_layouts`` receives the file headers. By default, every header name becomes a string
    column. Files that were withdrawn from this lakehouse are excluded.
    """
    lake.deliveries.replace(
        lake.without_withdrawn(landing.headers()), marks, replace_schema=True
    )
    headers = lake.deliveries.read()
    layouts = (choose_layouts or _build_string_layouts)(headers)
    overwrite = partial(Table.replace, marks=marks, replace_schema=True)
    validate_and_route_lines(lake, landing.lines(), headers, layouts, overwrite)


def column_names(
    header_names: Iterable[str], normalize: Callable[[str], str] = str.lower
) -> list[str]:
    """Drop empty, reserved and duplicate header names, ignoring case by default as Spark does."""
    reserved = ("", *METADATA_COLUMNS, *_VALIDATION_COLUMNS)
    by_name = dict.fromkeys(reserved)
    for header_name in header_names:
        by_name.setdefault(normalize(header_name), header_name)
    return list(by_name.values())[len(reserved) :]


def cast_feed_column(feed: Feed, column: str) -> Column:
    """Cast a Bronze string column to its type in the feed schema. Invalid values become null."""
    return parse_as(col(feed.heading(column)), feed.schema[column].dataType)


def read_feed(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Read a Bronze table with the column names and types of its feed schema."""
    return (
        lake.bronze[feed]
        .read()
        .select([cast_feed_column(feed, c).alias(c) for c in feed.schema.names])
    )


def build_load_report(lake: Lakehouse) -> DataFrame:
    """Summarise the loaded and quarantined rows for each delivered file."""
    file_key = ("file_path", "source_tag")
    loaded_dfs = [
        lake.bronze[feed]
        .read()
        .select(
            *file_key,
            lit(True).alias("loaded"),
            cast_feed_column(feed, feed.amount_column).alias("amount"),
            cast_feed_column(feed, feed.label_column).alias("label"),
        )
        for feed in FEEDS
    ]
    quarantined_df = lake.quarantine.read().select(
        *file_key, lit(False).alias("loaded")
    )
    return (
        union_all(
            [*loaded_dfs, quarantined_df, lake.deliveries.read().select(*file_key)]
        )
        .groupBy(*file_key)
        .agg(
            count_if("loaded").alias("rows_loaded"),
            count_if(~col("loaded")).alias("rows_quarantined"),
            total(col("amount")).alias("amount_total"),
            count_if(col("label") == 1).alias("fraud_rows"),
        )
    )


def restore_landing(lake: Lakehouse, data_dir: str) -> LandingZone:
    """Restore the deliveries archived in ``landing_lines`` as CSV files in the lakehouse."""
    archive_df = read_input(lake.spark, data_dir, "landing_lines")
    state = input_state(lake.spark, data_dir, "landing_lines")
    return restore_files(archive_df, f"{lake.root}/landing", state)


@job
def ingest_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV deliveries into Bronze and return a per-file load report."""
    lake = Lakehouse(spark, output_dir)
    write_bronze(lake, restore_landing(lake, data_dir))
    return build_load_report(lake)


def _build_string_layouts(headers: DataFrame) -> Layouts:
    """Build all-string layouts: declared columns first, then extra ones by descending frequency."""
    header_names_df = headers.select("source_tag", explode("headings").alias("heading"))
    header_counts = header_names_df.groupBy("source_tag", "heading").count().collect()
    ranked_headers = sorted(
        (-file_count, tag, name) for tag, name, file_count in header_counts
    )

    def build_layout(feed: Feed) -> dict[str, str]:
        observed_names = (
            name for _, tag, name in ranked_headers if tag == feed.source_tag
        )
        return dict.fromkeys(column_names([*feed.headings, *observed_names]), "string")

    return {feed: build_layout(feed) for feed in FEEDS}


def _parse_and_validate(
    lines: DataFrame, headers: DataFrame, feed: Feed, layout: Mapping[str, str]
) -> DataFrame:
    """Parse a feed's valid records into columns and keep malformed records as raw lines.

    Empty fields and columns missing from a file are null. Fields that are not in the layout are
    preserved in the ``other_fields`` map.
    """
    layout_names = lit(list(layout)).cast("array<string>")
    extra_names = array_except("headings", layout_names)

    def get_positions(names: Column) -> Column:
        return transform(
            names, lambda name: array_position("headings", name).cast("int") - 1
        )

    # Resolve column positions once per file rather than once per line.
    files_df = headers.filter(col("source_tag") == feed.source_tag).withColumns(
        {
            "places": get_positions(layout_names),
            "others": extra_names,
            "other_places": get_positions(extra_names),
        }
    )
    records_df = (
        extract_file_records(lines.filter(feed.delivers(col("file_name"))), files_df)
        .withColumn("_reason", malformed_reason())
        .withColumn("fields", when(isnull("_reason"), split_fields(col("line_text"))))
    )
    cast_exprs = [
        f"CAST(nullif(get(fields, places[{index}]), '') AS {type_name})"
        for index, type_name in enumerate(layout.values())
    ]
    return records_df.selectExpr(
        *cast_exprs,
        "map_from_arrays(others, transform(other_places, at -> nullif(get(fields, at), '')))",
        "file_path",
        "source_tag",
        "if(_reason IS NULL, 'yes', 'no')",
        "_reason",
        "if(_reason IS NULL, NULL, line_text)",
    ).toDF(*layout, *METADATA_COLUMNS, *_VALIDATION_COLUMNS)
