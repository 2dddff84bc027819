"""Working storage that outlives any executor: folders under ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import setting
from riskloom.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCOPED_CHECKPOINTS: ContextVar[list[Location]] = ContextVar("copies_in_scope")
_CHECKPOINT_LOCATIONS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = (
        Location(spark, get_shared_folder(spark))
        / f"riskloom-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path


@contextmanager
def own_folder(parent: Location, purpose: str) -> Iterator[Location]:
    """Yield a temporary folder under ``parent``, for files that must be on its file system."""
    folder = parent / f"_{purpose}-{uuid.uuid4().hex}"
    folder.make_folder()
    try:
        yield folder
    finally:
        _remove(folder)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating their lineage.

    Unlike a native checkpoint, Parquet gives downstream steps column pruning and accurate size
    statistics. The files last until the enclosing :func:`scratch_scope`, or else the application,
    exits. Upstream shuffle files are released immediately, since nothing is recomputed from them.
    ``reader`` is the session that reads the result and defaults to the session of ``rows``.
    """
    spark = rows.sparkSession
    folder = Location(spark, create_scratch_folder(spark, "rows"))
    _SCOPED_CHECKPOINTS.get([]).append(folder)
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.mode("append").parquet(folder.path)
    materialized = (reader or spark).read.schema(rows.schema).parquet(folder.path)
    _CHECKPOINT_LOCATIONS[materialized] = folder
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again."""
    for df in dfs:
        _remove(_CHECKPOINT_LOCATIONS.pop(df))


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the files that :func:`materialize` wrote within the block.

    Yields a function that retains a materialized DataFrame by moving it to the enclosing scope.
    """
    parent_checkpoints = _SCOPED_CHECKPOINTS.get([])
    checkpoints = []

    def move_to_parent_scope(df: DataFrame) -> DataFrame:
        checkpoints.remove(_CHECKPOINT_LOCATIONS[df])
        parent_checkpoints.append(_CHECKPOINT_LOCATIONS[df])
        return df

    token = _SCOPED_CHECKPOINTS.set(checkpoints)
    try:
        yield move_to_parent_scope
    finally:
        _SCOPED_CHECKPOINTS.reset(token)
        for folder in checkpoints:
            _remove(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _remove(scratch_folder: Location) -> None:
    scratch_folder.file_system.delete(scratch_folder.hadoop_path, True)
    scratch_folder.file_system.cancelDeleteOnExit(scratch_folder.hadoop_path)
