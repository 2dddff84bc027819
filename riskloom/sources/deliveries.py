"""File discovery, header matching and field splitting for CSV deliveries.

Every file has its own header, and columns can vary between files from the same source. Files are
therefore read as splittable text and each line is joined to its file's header. The headers (one
row per file) are broadcast only if their measured size allows it.

In this module, *records* are the non-empty, non-header lines, with ``file_path``,
``source_tag``, ``line_text``, and their file's ``headings`` and ``width``.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    sequence,
    size,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from riskloom.functions.csv_fields import count_fields, has_valid_quoting, split_fields
from riskloom.operators.hot_keys import join_materialized
from riskloom.operators.joins import SALT_BUCKETS_PER_TASK, is_broadcastable
from riskloom.scratch import materialize
from riskloom.session import get_shuffle_partitions, create_small_df
from riskloom.sources.feeds import FEEDS
from riskloom.sources.storage import Location, fingerprint_files

# By default a file stream skips files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"
# Maximum bytes per micro-batch, unless a single file is larger.
BATCH_BYTES = 16 << 30
# File bytes per salt bucket when lines are shuffle-joined to their headers.
LANE_BYTES = 1 << 20

# Schemas of the Spark sources used to read file contents and to list files.
FILE_FORMAT_SCHEMAS = {
    "text": "value string",
    "binaryFile": "path string, modificationTime timestamp, length long, content binary",
}

_MAX_OPEN_FILES = 32

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class LandingZone:
    """A folder of incoming CSV files, searched recursively.

    ``root`` may be a glob matching several folders. Files are identified by their relative path.
    """

    spark: SparkSession
    root: str

    def lines(self) -> DataFrame:
        """Read the lines of all feed files. Filtering on ``file_name`` prunes the other files."""
        return self._lines(self.spark.read)

    def line_stream(self, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Stream the same rows as :meth:`lines`, reading each file once when it arrives."""
        reader = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return self._lines(reader)

    def headers(self, lines: DataFrame | None = None) -> DataFrame:
        """Return one header row per file, limited to the files in ``lines`` if given.

        Spark's readers cannot stop after a file's first line, so headers are read on the driver
        to avoid a full scan.
        """
        if lines is None:
            lines = self._load(self.spark.read, "binaryFile").select(
                *_file_metadata_columns()
            )
        files = (
            lines.filter("file_bytes > 0")
            .select("file_uri", "file_bytes")
            .distinct()
            .collect()
        )
        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            locations = (Location(self.spark, unquote(file.file_uri)) for file in files)
            first_lines = zip(
                files, pool.map(Location.first_line, locations), strict=True
            )
            rows = [(*file, line) for file, line in first_lines]
        df = create_small_df(
            self.spark, rows, "file_uri string, file_bytes long, line_text string"
        )
        return _parse_headers(df.withColumn("file_path", self._file_path("file_uri")))

    def state(self) -> str:
        """Return a fingerprint that changes when a file is added, modified or removed."""
        return fingerprint_files(self._load(self.spark.read, "binaryFile"))

    def _lines(self, reader: Reader) -> DataFrame:
        line = col("value")
        without_cr = when(line.endswith("\r"), left(line, length(line) - 1))
        return self._load(reader.option("lineSep", "\n"), "text").select(
            self._file_name().alias("file_name"),
            *_file_metadata_columns(),
            without_cr.otherwise(line).alias("line_text"),
        )

    def _load(self, reader: Reader, file_format: str) -> DataFrame:
        patterns = ",".join(feed.file_pattern for feed in FEEDS)
        feed_reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"{{{patterns}}}"
        )
        return feed_reader.format(file_format).load(self.root)

    def _file_name(self) -> Column:
        return col("_metadata.file_name")

    def _file_path(self, uri_column: str) -> Column:
        depth = Location(self.spark, self.root).depth()
        rel_path = regexp_replace(
            uri_column, rf"\A[^/]*(?://[^/]*)?+(?:/[^/]*){{{depth}}}/", ""
        )
        return url_decode(replace(rel_path, lit("+"), lit("%2B")))


def extract_file_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Extract records from :class:`LandingZone` lines, with all materialized header columns."""
    lines = lines.drop("file_name")
    join_keys = ["file_uri", "file_bytes"]
    if is_broadcastable(headers):
        return _parse_records(lines.join(broadcast(headers), join_keys))
    max_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(lines.sparkSession)
    num_buckets = least(ceil(col("file_bytes") / LANE_BYTES), lit(max_buckets))
    salted_lines = lines.withColumn("lane", pmod(xxhash64("line_text"), num_buckets))
    salted_headers = headers.withColumn(
        "lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return _parse_records(
        salted_lines.join(salted_headers, [*join_keys, "lane"]).drop("lane")
    )


def extract_archive_headers(archive: DataFrame) -> DataFrame:
    """Extract feed headers from a table of ``file_path``, ``line_no`` and ``line_text``."""
    headers = _parse_headers(archive.filter("line_no = 1").drop("line_no"))
    return headers.filter("source_tag IS NOT NULL")


def extract_archive_records(archive: DataFrame) -> DataFrame:
    """Extract feed records from a table of ``file_path``, ``line_no`` and ``line_text``."""
    headers = materialize(extract_archive_headers(archive))
    return _parse_records(
        join_materialized(archive, headers, ["file_path"], spread_by=["line_no"])
    )


def malformed_reason() -> Column:
    """Return the reason a record cannot be parsed into its file's columns, or null if valid."""
    line = col("line_text")
    return when(~has_valid_quoting(line), "bad_quoting").when(
        count_fields(line) != col("width"), "field_count"
    )


def source_tag_for_file(file_name: Column) -> Column:
    """Return the source tag of the feed matching this base name, or null if none matches."""
    return coalesce(
        *(when(feed.delivers(file_name), feed.source_tag) for feed in FEEDS)
    )


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    header_columns = {
        "source_tag": source_tag_for_file(substring_index("file_path", "/", -1)),
        "headings": split_fields(col("header_text")),
    }
    return first_lines.withColumnRenamed("line_text", "header_text").withColumns(
        header_columns
    )


def _file_metadata_columns() -> list[Column]:
    metadata = col("_metadata")
    return [
        metadata.file_path.alias("file_uri"),
        metadata.file_size.alias("file_bytes"),
    ]


def _parse_records(lines_with_headers: DataFrame) -> DataFrame:
    records = lines_with_headers.filter("line_text NOT IN ('', header_text)").drop(
        "header_text"
    )
    return records.withColumn("width", size("headings"))
