"""Rank, deduplicate and number rows that share a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    least,
    lit,
    sequence,
)

from riskloom.session import get_shuffle_partitions

DUPLICATES_PER_TASK = 100_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so each task shuffles at most ``limit`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_cols`` descending with nulls last."""
    order_by = [desc_nulls_last(column) for column in order_cols]
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def number_duplicates(df: DataFrame, chunk: int = DUPLICATES_PER_TASK) -> DataFrame:
    """Keep all rows and add a 1-based ``occurrence`` number within each group of exact duplicates.

    Duplicates are interchangeable, so only their count is shuffled and then exploded back into rows.
    Groups with more than ``chunk`` rows are exploded across multiple tasks.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    group_size = col("_copies")
    chunk_start = col("_first")
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    small_groups_df = counts_df.filter(group_size <= chunk).withColumn("_first", lit(1))
    large_groups_df = (
        counts_df.filter(group_size > chunk)
        .withColumn("_first", explode(sequence(lit(1), group_size, lit(chunk))))
        .repartition(num_partitions, "_first", *df.columns)
    )
    occurrence = explode(
        sequence(chunk_start, least(chunk_start + (chunk - 1), group_size))
    )
    return small_groups_df.unionByName(large_groups_df).select(
        *df.columns, occurrence.alias("occurrence")
    )
