"""Strict string parsers. Spark's casts also accept whitespace, ``1d`` and partial timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DoubleType, IntegralType

INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, returning null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as a double or integer type (null if invalid). Other types are left as text."""
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    return text
