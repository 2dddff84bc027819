"""Replay of stored inputs as streams, for example for a backfill.

The file source streams whole files, and a table's files can be any size. On each start, new input
files are therefore rewritten to a staging directory under the job root, which the stream monitors.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators.hot_keys import join_materialized
from riskloom.scratch import materialize
from riskloom.session import create_small_df
from riskloom.sources.archive import RestoredLandingZone, write_deliveries
from riskloom.sources.deliveries import MAX_FILE_AGE, BATCH_BYTES, LandingZone
from riskloom.sources.inputs import input_location, read_input
from riskloom.sources.storage import Location
from riskloom.streaming.runner import StreamJob

MIN_BATCHES = 3

# Spark treats a path as a glob pattern unless these characters are escaped.
_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")


def replay_input(
    job: StreamJob, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream of several micro-batches, each at most ``batch_bytes``."""

    def write_chunks(new_df: DataFrame, _: DataFrame, folder: Location) -> None:
        rows_per_file = math.ceil(new_df.count() / MIN_BATCHES)
        new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)

    input_df = read_input(job.spark, data_dir, name)
    staging_dir = _replay_folder(job.spark, job.root, name)
    _stage_new_files(input_df, staging_dir, write_chunks)
    max_bytes = max(min(batch_bytes, staging_dir.size() // MIN_BATCHES), 1)
    options = {
        "maxBytesPerTrigger": max_bytes,
        "maxFileAge": MAX_FILE_AGE,
        "recursiveFileLookup": True,
    }
    return (
        job.spark.readStream.schema(input_df.schema)
        .options(**options)
        .parquet(staging_dir.path)
    )


def replay_landing(
    spark: SparkSession, data_dir: str, root: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[LandingZone]:
    """Replay the ``landing_lines`` archive in batches of complete deliveries.

    Yields the landing zone in its initial state, and again after each batch arrives.
    """
    input_bytes = input_location(spark, data_dir, "landing_lines").size()
    num_batches = max(MIN_BATCHES, math.ceil(input_bytes / batch_bytes))
    staging_dir, landing_dir = (
        _replay_folder(spark, root, name) for name in ("waiting", "landing")
    )
    _stage_new_files(
        read_input(spark, data_dir, "landing_lines"),
        staging_dir,
        lambda new_df, staged_df, folder: write_deliveries(
            _get_deliverable_lines(new_df, staged_df), folder, num_batches
        ),
    )
    landing = RestoredLandingZone.at(landing_dir)
    yield landing
    for batch_dir in staging_dir.glob("files-*/turn=*"):
        batch_dir.move_to(landing_dir / f"{batch_dir.name}-{batch_dir.parent.name}")
        yield landing


def _replay_folder(spark: SparkSession, root: str, name: str) -> Location:
    return Location(spark, root) / f"replay/{name}"


def _stage_new_files(
    input_df: DataFrame,
    root: Location,
    write: Callable[[DataFrame, DataFrame, Location], None],
) -> None:
    """Stage new input files, if any, by calling ``write`` with the new and already staged rows.

    The output folder is published together with a manifest of its source files.
    """
    spark = input_df.sparkSession
    input_files = set(input_df.inputFiles())
    staged_files = {
        uri
        for manifest in root.glob("files-*/_inputs")
        for uri in manifest.read_text().splitlines()
    }

    def read_files(uris: set[str]) -> DataFrame:
        if not uris:
            return create_small_df(spark, [], input_df.schema)
        paths = (
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(uri)) for uri in sorted(uris)
        )
        return spark.read.schema(input_df.schema).parquet(*paths)

    def write_with_manifest(folder: Location) -> None:
        write(
            read_files(input_files - staged_files),
            read_files(input_files & staged_files),
            folder,
        )
        (folder / "_inputs").create_text("\n".join(sorted(input_files - staged_files)))

    if input_files - staged_files:
        (root / f"files-{uuid.uuid4().hex}").create_folder(write_with_manifest)


def _get_deliverable_lines(new_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return new lines with a header, earlier lines whose header is new, and those headers."""
    lines = new_df.withColumn("is_new", lit(True)).union(
        staged_df.withColumn("is_new", lit(False))
    )
    headers = materialize(
        lines.filter("line_no = 1")
        .selectExpr("file_path", "is_new AS header_is_new")
        .join(new_df.select("file_path").distinct(), "file_path", "left_semi")
    )
    lines_with_header = join_materialized(lines, headers, ["file_path"], ["line_no"])
    return lines_with_header.filter("is_new OR header_is_new OR line_no = 1").select(
        new_df.columns
    )
