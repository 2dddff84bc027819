"""Run vectorized code in Spark's Python workers on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.scratch import create_scratch_folder
from riskloom.session import to_struct_type
from riskloom.sources.storage import Location

# Intermediate arrays use tens of bytes per byte of text. At this size they fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Each batch occupies several off-heap buffers in both the JVM and Python. Spark's default is 64 MiB.
BATCH_BYTES = 1 << 23
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def configure_workers(spark: SparkSession) -> None:
    """Distribute this library to workers and limit the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library once per SparkContext so executors can import it without installing it."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    package = Path(__file__).parents[1]
    # If the library was imported from an archive, it was already distributed via ``--py-files``.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = Location(spark, create_scratch_folder(spark, "code"))
        target = folder / f"{folder.name}.zip"
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays or lists."""
    configure_workers(df.sparkSession)
    spark_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to slices of whole rows with about ``SLICE_BYTES`` bytes in the ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, SLICE_BYTES)), schema
    )


def map_text_to_columns(
    df: DataFrame, func: Callable[[pa.Array], Columns], added_schema: str
) -> DataFrame:
    """Replace the ``text`` column with the ``added_schema`` columns that ``func`` computes from it."""
    passthrough_schema = df.drop("text").schema

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **{name: batch[name] for name in passthrough_schema.names},
            **func(batch["text"]),
        }

    return map_texts(
        df,
        process_batch,
        StructType([*passthrough_schema, *to_struct_type(added_schema)]),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches where the cumulative size of ``text`` crosses a multiple of ``slice_bytes``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, offsets, counts = np.unique(
            (np.cumsum(lengths) - lengths) // slice_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, offsets, counts)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays or lists keyed by column name, cast to ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
        for values in [columns[field.name]]
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )
