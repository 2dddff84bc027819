"""Helpers for quoting data-derived column names and formatting type names for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DataType


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or quotes."""
    return col("`" + name.replace("`", "``") + "`")


def sql_type_name(data_type: DataType) -> str:
    """Return the SQL type name, reporting ``timestamp_ntz`` as ``timestamp``."""
    return data_type.simpleString().removesuffix("_ntz")
