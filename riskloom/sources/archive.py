"""Restoration of archived delivery rows to CSV files for re-ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    pmod,
    regexp_extract,
    substring_index,
    url_decode,
    url_encode,
    xxhash64,
)

from riskloom.functions.numbers import floor_div
from riskloom.sources.deliveries import (
    FILE_FORMAT_SCHEMAS,
    LandingZone,
    Reader,
    source_tag_for_file,
)
from riskloom.sources.storage import Location
from riskloom.sources.versions import VersionedFolder

LINES_PER_PART_FILE = 250_000

_PARTITION_COLUMNS = ("turn", "piece", "delivery")


class RestoredLandingZone(LandingZone):
    """A landing zone that stores CSV part files in partition folders named after each delivery.

    Only one task can write a file, so large deliveries are split into parts, each with the header.
    File name patterns are matched against the folder names, and non-matching folders are pruned.
    """

    @classmethod
    def at(cls, root: Location) -> LandingZone:
        """Open the landing zone, adding a placeholder because partition discovery needs a file."""
        placeholder = root / "turn=none/piece=0/delivery=none/empty"
        if not placeholder.exists():
            placeholder.create_text("")
        return cls(root.spark, root.path)

    def _load(self, reader: Reader, file_format: str) -> DataFrame:
        schema = f"{FILE_FORMAT_SCHEMAS[file_format]}, turn string, piece long, delivery string"
        files = reader.format(file_format).schema(schema).load(self.root)
        return files.filter(source_tag_for_file(self._file_name()).isNotNull())

    def _file_name(self) -> Column:
        # No need to decode: the feed patterns contain no characters affected by URL encoding.
        return substring_index("delivery", "%2F", -1)

    def _file_path(self, uri_column: str) -> Column:
        # The path is encoded three times: on restore, as a partition folder name, and in the URI.
        encoded_path = regexp_extract(uri_column, r"/delivery=([^/]*)/[^/]*\z", 1)
        return url_decode(url_decode(url_decode(encoded_path)))


def restore_files(
    archive: DataFrame,
    folder: str,
    archive_version: str,
    lines_per_piece: int = LINES_PER_PART_FILE,
) -> LandingZone:
    """Restore a table of ``file_path``, ``line_no`` and ``line_text`` to files in ``folder``.

    Files already restored for the same ``archive_version`` are reused, so a restarted job reads
    the same files as the original run.
    """
    restored = VersionedFolder(archive.sparkSession, folder).built_from(
        archive_version,
        lambda root: write_deliveries(archive, root, 1, lines_per_piece),
    )
    return RestoredLandingZone.at(restored)


def write_deliveries(
    archive: DataFrame,
    root: Location,
    num_batches: int,
    lines_per_piece: int = LINES_PER_PART_FILE,
) -> None:
    """Hash-partition deliveries into ``turn=N`` folders, keeping each delivery's parts together."""
    chunked_lines = archive.withColumn(
        "piece", floor_div(col("line_no") - 1, lines_per_piece)
    )
    headers = archive.filter("line_no = 1").join(
        chunked_lines.select("file_path", "piece").distinct(), "file_path"
    )
    (
        chunked_lines.filter("line_no > 1")
        .unionByName(headers)
        .withColumn("turn", pmod(xxhash64("file_path"), num_batches))
        .withColumn("delivery", url_encode("file_path"))
        .repartition(*_PARTITION_COLUMNS)
        .sortWithinPartitions(*_PARTITION_COLUMNS, "line_no")
        .select(*_PARTITION_COLUMNS, "line_text")
        .write.partitionBy(*_PARTITION_COLUMNS)
        .option("maxRecordsPerFile", 0)
        .text(root.path)
    )
