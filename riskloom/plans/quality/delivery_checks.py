"""Data quality checks for archived CSV deliveries (``file_path``, ``line_no``, ``line_text``)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    min_by,
    posexplode,
    struct,
    when,
)

from riskloom.functions.csv_fields import split_fields
from riskloom.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN, parse_timestamp
from riskloom.jobs import job
from riskloom.sources.deliveries import (
    extract_archive_headers,
    extract_archive_records,
    malformed_reason,
)
from riskloom.sources.feeds import ANON, CARD, FEEDS, WALLET, Feed
from riskloom.sources.inputs import read_input
from riskloom.sources.lakehouse import Lakehouse

VALUE_TYPES = ("empty", "integer", "decimal", "timestamp", "text")
_BIGINT_PATTERN = r"\A-?[0-9]{1,18}\z"

_TIME_VALIDATORS: dict[Feed, Callable[[Column], Column]] = {
    CARD: lambda value: parse_timestamp(value).isNotNull(),
    ANON: lambda value: value.rlike(NUMBER_PATTERN),
    WALLET: lambda value: value.rlike(INTEGER_PATTERN),
}


def infer_column_types(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Count values by type and infer the narrowest common type for each source and column."""
    well_formed = records.filter(malformed_reason().isNull())
    values = well_formed.select(
        "source_tag", "headings", posexplode(split_fields(col("line_text")))
    ).selectExpr("source_tag", "headings[pos] AS column_name", "col AS value")
    type_counts = values.groupBy(
        "source_tag", "column_name", _value_type_index(col("value")).alias("kind")
    ).count()
    # Include every header column, even if no record has a value for it.
    header_columns = headers.selectExpr(
        "source_tag", "explode(headings) AS column_name"
    )
    count_columns = [f"n_{value_type}" for value_type in VALUE_TYPES]
    narrowest_type = """CASE
        WHEN n_text > 0 OR n_integer + n_decimal + n_timestamp = 0 THEN 'string'
        WHEN n_timestamp = 0 THEN if(n_decimal = 0, 'bigint', 'double')
        ELSE if(n_integer + n_decimal = 0, 'timestamp', 'string') END AS inferred_type"""
    return (
        type_counts.unionByName(header_columns, allowMissingColumns=True)
        .groupBy("source_tag", "column_name")
        .agg(
            *(
                expr(f"sum(if(kind = {i}, count, 0)) AS {c}")
                for i, c in enumerate(count_columns)
            )
        )
        .selectExpr("source_tag", "column_name", narrowest_type, *count_columns)
    )


def find_invalid_records(archive: DataFrame) -> DataFrame:
    """Return lines that are malformed or have an invalid ID, time, amount or label, with reasons."""
    records = extract_archive_records(archive).withColumn(
        "fields", split_fields(col("line_text"))
    )
    errors = [
        when(col("source_tag") == feed.source_tag, _first_validation_error(feed))
        for feed in FEEDS
    ]
    # Explode the error instead of filtering on it, so Spark does not split the line again
    # for each field the filter would reference.
    reason = explode(array_compact(array(coalesce(malformed_reason(), *errors))))
    return records.select(
        "file_path", "line_no", "source_tag", reason.alias("reason"), "line_text"
    )


def detect_header_drift(archive: DataFrame) -> DataFrame:
    """Compare each file's header with the most common header for its source."""
    headers = extract_archive_headers(archive)
    variants = headers.groupBy("source_tag", "headings").agg(
        struct(-count("*"), F.min("file_path")).alias("rank")
    )
    expected_headers = variants.groupBy("source_tag").agg(
        min_by("headings", "rank").alias("usual")
    )
    line_counts = archive.groupBy("file_path").agg((count("*") - 1).alias("data_lines"))
    return (
        headers.join(broadcast(expected_headers), "source_tag")  # One row per feed.
        .join(line_counts, "file_path")
        .selectExpr(
            "file_path",
            "source_tag",
            "array_except(headings, usual) AS added",
            "array_except(usual, headings) AS missing",
            "array_intersect(headings, usual) <> array_intersect(usual, headings) AS reordered",
            "data_lines",
        )
    )


@job
def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's column types from all values, with counts that explain type widening."""
    archive = read_input(spark, data_dir, "landing_lines")
    return infer_column_types(
        extract_archive_records(archive), extract_archive_headers(archive)
    )


@job
def validate_csv_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid lines from all deliveries to the ``rejects`` table and return it."""
    rejects = Lakehouse(spark, output_dir).table("rejects")
    rejects.replace(find_invalid_records(read_input(spark, data_dir, "landing_lines")))
    return rejects.read()


@job
def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, missing and reordered columns for each delivery."""
    return detect_header_drift(read_input(spark, data_dir, "landing_lines"))


def _value_type_index(value: Column) -> Column:
    """Return the index of the first matching type in ``VALUE_TYPES``."""
    return (
        when(value == "", 0)
        .when(value.rlike(_BIGINT_PATTERN), 1)
        .when(value.rlike(NUMBER_PATTERN) | (value == "NaN"), 2)
        .when(parse_timestamp(value).isNotNull(), 3)
        .otherwise(4)
    )


def _first_validation_error(feed: Feed) -> Column:
    """Return a record's first validation error, skipping columns missing from its file."""
    checks = {
        "missing_id": (feed.id_column, lambda value: value != ""),
        "bad_time": (feed.time_column, _TIME_VALIDATORS[feed]),
        "bad_amount": (
            feed.amount_column,
            lambda value: (value == "") | value.rlike(NUMBER_PATTERN),
        ),
        "bad_label": (feed.label_column, lambda value: value.isin("", "0", "1")),
    }
    errors = []
    for reason, (column, is_valid) in checks.items():
        if column:
            position = array_position("headings", feed.heading(column)).cast("int")
            value = get("fields", position - 1)
            errors.append(when(value.isNotNull() & ~is_valid(value), reason))
    return coalesce(*errors)
