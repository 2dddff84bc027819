"""Readers for input tables: Parquet files or folders named ``NAME.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.schemas import INPUT_TABLES
from riskloom.sources.storage import Location, fingerprint_files


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def input_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising if any column is missing."""
    return require_columns(
        read_as_found(spark, data_dir, name), name, *INPUT_TABLES[name].names
    )


def read_as_found(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with only the declared columns that are present in its files."""
    path = input_location(spark, data_dir, name).path
    reader = spark.read.option("ignoreCorruptFiles", False)
    file_columns = {column.lower() for column in reader.parquet(path).columns}
    read_schema = StructType(
        [field for field in INPUT_TABLES[name] if field.name in file_columns]
    )
    return reader.schema(read_schema).parquet(path)


def require_columns(df: DataFrame, table_name: str, *columns: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`MissingColumnsError` if any column is missing."""
    if missing := [column for column in columns if column not in df.columns]:
        raise MissingColumnsError(
            f"The table {table_name} lacks the columns {', '.join(missing)}."
        )
    return df


def input_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint of the table's files for change detection, without reading any rows."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return fingerprint_files(reader.load(input_location(spark, data_dir, name).path))
