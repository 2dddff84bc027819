"""Single-pass column profiling for tables with any schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from riskloom.functions.names import quoted_col, sql_type_name
from riskloom.functions.numbers import nan_as_null
from riskloom.operators.joins import union_all


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count and statistics (null if not applicable)."""

    def profile_column(field: StructField) -> Column:
        def cast_if_type(expected_type: type[DataType], target_type: str) -> Column:
            type_matches = isinstance(field.dataType, expected_type)
            return (quoted_col(field.name) if type_matches else lit(None)).cast(
                target_type
            )

        numbers = cast_if_type(NumericType, "double")
        timestamps = cast_if_type(TimestampNTZType, "timestamp_ntz")
        return struct(
            lit(field.name).alias("column_name"),
            lit(sql_type_name(field.dataType)).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(quoted_col(field.name).isNull()).alias("n_null"),
            F.sum(numbers).alias("total"),
            F.min(nan_as_null(numbers)).alias("min_number"),
            F.max(nan_as_null(numbers)).alias("max_number"),
            F.min(timestamps).alias("min_time"),
            F.max(timestamps).alias("max_time"),
            F.max(length(cast_if_type(StringType, "string"))).alias("max_length"),
        )

    profiles = df.agg(array(*map(profile_column, df.schema)).alias("columns"))
    return profiles.select(inline("columns"))


def describe_exports(
    spark: SparkSession, export_dir: str, table_names: Iterable[str]
) -> DataFrame:
    """Compute control totals per table and column by reading the exports as plain Parquet."""
    return union_all(
        describe_columns(spark.read.parquet(f"{export_dir}/{name}")).select(
            lit(name).alias("table_name"),
            *("column_name", "data_type", "n_rows", "n_null", "total"),
            col("max_time").alias("latest"),
        )
        for name in table_names
    )
