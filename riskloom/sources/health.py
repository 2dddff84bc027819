"""Read tables that may be missing or corrupt without failing the job."""

import logging
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.types import StructType

from riskloom.functions.names import quoted_col
from riskloom.schemas import INPUT_TABLES
from riskloom.session import create_small_df
from riskloom.sources.inputs import input_location, read_as_found
from riskloom.sources.storage import Location
from riskloom.sources.tables import Table

log = logging.getLogger(__name__)

# Statuses for fully readable, corrupt and missing tables, respectively.
SOUND = "SUCCESS"
DAMAGED = "ERROR"
MISSING = "FAILED"

# Spark and Hadoop errors for unreadable files. Other failures do not imply a corrupt table.
_FILE_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA|ChecksumException"
)


@dataclass(frozen=True)
class ReadResult:
    """The result of a read: all rows on success, or an empty DataFrame and an error message."""

    status: str
    rows: DataFrame
    row_count: int | None = None
    version: int | None = None
    message: str | None = None


def read_table_or_empty(
    table: Table, schema: StructType, columns: Collection[str] | None = None
) -> ReadResult:
    """Read a stored table, falling back to an empty DataFrame with the declared schema.

    If ``columns`` is given, only those present in the table are validated and returned.
    """

    def load_table() -> tuple[DataFrame, int | None]:
        table.verify_files()
        return table.read(), table.require_latest().number

    return _try_read(table.location, load_table, schema, columns)


def read_input_or_empty(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Collection[str] | None = None,
) -> ReadResult:
    """Like :func:`read_table_or_empty`, for an input table."""
    location = input_location(spark, data_dir, name)

    def load_input() -> tuple[DataFrame, int | None]:
        if not location.exists():
            raise FileNotFoundError(f"{location.path} does not exist.")
        return read_as_found(spark, data_dir, name), None

    return _try_read(location, load_input, INPUT_TABLES[name], columns)


def _try_read(
    location: Location,
    load_fn: Callable[[], tuple[DataFrame, int | None]],
    schema: StructType,
    columns: Collection[str] | None,
) -> ReadResult:
    try:
        df, version = load_fn()
        selected = [
            quoted_col(name)
            for name in df.columns
            if columns is None or name in columns
        ]
        # A plain count only reads file footers; counting nulls forces each column to be decoded.
        row_count = df.agg(
            count("*"), *(count_if(isnull(c)) for c in selected)
        ).first()[0]
    except (OSError, PySparkException, Py4JJavaError) as error:
        if not isinstance(error, OSError) and not _FILE_ERROR_PATTERN.search(
            str(error)
        ):
            raise
        message = _first_line(error)
        status = MISSING if isinstance(error, FileNotFoundError) else DAMAGED
        log.warning("%s counts as empty: %s", location.path, message)
        return ReadResult(
            status, create_small_df(location.spark, [], schema), message=message
        )
    return ReadResult(SOUND, df.select(selected), row_count, version)


def _first_line(error: Exception) -> str:
    text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return text.partition("\n")[0]
