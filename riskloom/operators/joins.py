"""Null-safe joins, and a salted join that adds group aggregates to rows without skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    explode,
    expr,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from riskloom.session import get_shuffle_partitions

# Upper limits for broadcast hints, regardless of the total data size.
BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 32 << 20

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
SALT_BUCKETS_PER_TASK = 4

_LANE, _LANES_USED = "_lane", "_lanes_used"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Each join key appears once in the result."""
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_keys.items())
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Larger inputs are shuffled."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's row count and JSON size allow a broadcast."""
    if df.count() > BROADCAST_ROWS:
        return False
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= BROADCAST_BYTES


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
    refine: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add group aggregates to every row, like a window partitioned by ``keys``.

    A window would send all rows of a hot key to one task. Instead, rows are salted with a hash of
    ``spread_by``, and each group's aggregates are replicated only to the salt buckets it uses.
    Small groups cost nothing extra, hot keys are joined across all tasks, and no separate pass is
    needed to detect skew.

    ``refine`` transforms the aggregated DataFrame before it is joined back. It may add columns or
    filter out groups, which also drops their rows.
    """
    num_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(_LANE, pmod(xxhash64(*spread_by), num_buckets).cast("int"))
    groups = refine(
        salted.groupBy(*keys).agg(collect_set(_LANE).alias(_LANES_USED), *aggregates)
    )
    replicated = groups.withColumn(_LANE, explode(_LANES_USED)).drop(_LANES_USED)
    return null_safe_join(salted, replicated, [*keys, _LANE]).drop(_LANE)
