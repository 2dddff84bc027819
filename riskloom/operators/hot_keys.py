"""Detect hot keys and mitigate skew by distributing their rows across tasks.

Adaptive query execution (AQE) is not reliable for this. It detects skew by compressed size, and a hot
key's similar rows compress well. It also never splits a join whose other side was just aggregated on the key.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.operators.joins import (
    SALT_BUCKETS_PER_TASK,
    is_broadcastable,
    null_safe_join,
    union_all,
)
from riskloom.scratch import materialize
from riskloom.session import get_shuffle_partitions

# A key is hot if it has at least 1 / HOT_KEY_ONE_IN of all rows, so this also caps the number of hot keys.
HOT_KEY_ONE_IN = 1000
# Below this row count, processing a key in one task is faster than scheduling many tasks.
HOT_MIN_ROWS = 20_000

# Approximate maximum rows per side in a salt bucket when a key is skewed on both sides of a join.
TILE_ROWS = 2_000

# Target rows per task for chained aggregations, which buffer a task's rows once per step.
CHAIN_ROWS = 200_000

_SALT = "_lane"

SaltColumns = Sequence[Column | str]


class HotKeys:
    """Detect hot keys with an approximate top-k sketch, in one pass and without shuffling rows.

    The sketch only affects partitioning, so results are exact despite any estimation error.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        sketch_sql = f"approx_top_k(key, {HOT_KEY_ONE_IN}, {4 * HOT_KEY_ONE_IN})"
        is_hot_sql = f"top.count >= greatest({HOT_MIN_ROWS}, total / {HOT_KEY_ONE_IN})"
        self.hashes, self.row_count = (
            df.select(xxhash64(*keys).alias("key"))
            .selectExpr(f"{sketch_sql} AS commonest", "count(*) AS total")
            .selectExpr(f"filter(commonest, top -> {is_hot_sql}).item", "total")
            .first()
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        spread_by: SaltColumns,
        how: str = "inner",
    ) -> DataFrame:
        """Perform a null-safe join to ``lookup_df``, which should have few rows per key.

        Rows with hot keys are salted by ``spread_by``, and their lookup rows are replicated to each bucket.
        """
        if not self.hashes:
            return null_safe_join(df, lookup_df, self.keys, how)
        max_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        num_buckets = when(self._is_hot(), max_buckets).otherwise(1)
        salted_df = df.withColumn(_SALT, pmod(F.hash(*spread_by), num_buckets))
        replicated_df = lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), num_buckets - 1))
        )
        return null_safe_join(salted_df, replicated_df, [*self.keys, _SALT], how).drop(
            _SALT
        )

    def within_keys(
        self, df: DataFrame, func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``func``, a chain of progressively coarser aggregations and windows within each key.

        Non-hot keys are shuffled once for the whole chain, with a partition count that scales with
        the row count. Hot keys are shuffled at each step, so each step reduces their row count
        before the next one groups them.
        """
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(self.row_count / CHAIN_ROWS))
        if not self.hashes:
            return func(df.repartition(num_partitions, *self.keys))
        non_hot_df = df.filter(~self._is_hot()).repartition(num_partitions, *self.keys)
        return func(non_hot_df).unionByName(func(df.filter(self._is_hot())))

    def _is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(self.hashes)


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: SaltColumns,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table. Broadcast it if small enough, otherwise use ``HotKeys``."""
    if is_broadcastable(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    return HotKeys(df, keys).join(df, lookup_df, spread_by, how)


def salted_inner_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join on keys that may be skewed on both sides.

    Rows with hot keys are salted into buckets on each side, and every pair of buckets is joined
    separately. This bounds the work per task regardless of how many row pairs a key produces.
    """
    sides = {"_left": left_df, "_right": right_df}
    tagged_df = union_all(
        df.select(*keys, lit(1).alias(name)) for name, df in sides.items()
    )
    bucket_counts = [ceil(count(name) / TILE_ROWS).alias(name) for name in sides]
    hot_keys_df = materialize(
        tagged_df.groupBy(*keys).agg(*bucket_counts).filter("_left > 1 OR _right > 1")
    )

    def salt_side(side: str, other_side: str) -> DataFrame:
        df, one = sides[side], lit(1)
        return (
            join_materialized(df, hot_keys_df, keys, df.columns, "left")
            .withColumn(side, pmod(xxhash64(*df.columns), greatest(side, one)) + 1)
            .withColumn(other_side, explode(sequence(one, greatest(other_side, one))))
        )

    return (
        salt_side(*sides)
        .join(salt_side(*reversed(sides)), [*keys, *sides])
        .drop(*sides)
    )
