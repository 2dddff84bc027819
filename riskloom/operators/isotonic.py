"""Exact isotonic regression of rates, for many groups at once.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Each
block of sorted rows is therefore pooled independently, and only the resulting pools are merged,
many blocks at a time. Pool rates are strictly increasing, so ``n`` trials yield at most about
``n ** (2 / 3)`` pools.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    sequence,
    shiftleft,
    shiftright,
)

from riskloom.operators.ordered import BLOCK, BLOCK_BITS, POSITION, sort_into_blocks

_MERGE_BITS = 6


def fit_isotonic_rates(
    df: DataFrame, keys: Sequence[str], order_col: str, hits_col: str, trials_col: str
) -> DataFrame:
    """Add ``fitted_rate``, the non-decreasing least-squares fit to ``hits_col / trials_col``.

    ``df`` must have one row per group and value of ``order_col``.
    """
    blocks = sort_into_blocks(df, keys, [order_col])
    last_block = blocks.agg(F.max(BLOCK)).first()[0] or 0
    pools = blocks.select(
        *keys,
        col(POSITION).alias("first"),
        col(POSITION).alias("last"),
        col(hits_col).alias("hits"),
        col(trials_col).alias("trials"),
    )
    for merged_bits in range(0, last_block.bit_length() + _MERGE_BITS, _MERGE_BITS):
        pools = _pool_adjacent_violators(pools, keys, BLOCK_BITS + merged_bits)

    # Join each pool's rate to its first row in every block it spans, then forward-fill.
    spanned_blocks = sequence(
        shiftright("first", BLOCK_BITS), shiftright("last", BLOCK_BITS)
    )
    start_rates = pools.withColumn(BLOCK, explode(spanned_blocks)).select(
        greatest("first", shiftleft(BLOCK, BLOCK_BITS)).alias(POSITION),
        (col("hits") / col("trials")).alias("_rate"),
    )
    rate = F.last("_rate", ignorenulls=True).over(
        Window.partitionBy(BLOCK).orderBy(POSITION)
    )
    return blocks.join(start_rates, POSITION, "left").select(
        *df.columns, rate.alias("fitted_rate")
    )


def _pool_adjacent_violators(
    pools: DataFrame, keys: Sequence[str], position_bits: int
) -> DataFrame:
    """Run PAVA on each set of pools whose positions differ only in the low ``position_bits``."""

    # Nested so that it is pickled by value and executors do not need to import the package.
    def merge_pools(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        starts, merged = [], []
        values = (table[name].to_pylist() for name in ("last", "hits", "trials"))
        for start, (last, hits, trials) in enumerate(zip(*values, strict=True)):
            while merged and merged[-1][1] * trials >= hits * merged[-1][2]:
                start, (_, prev_hits, prev_trials) = starts.pop(), merged.pop()
                hits = hits + prev_hits
                trials = trials + prev_trials
            starts.append(start)
            merged.append((last, hits, trials))
        result = table.select([*keys, "first"]).take(starts)
        for name, column in zip(("last", "hits", "trials"), zip(*merged), strict=True):
            result = result.append_column(name, pa.array(column, pa.int64()))
        return result

    segments = pools.withColumn("_stretch", shiftright("first", position_bits))
    return segments.groupBy(*keys, "_stretch").applyInArrow(merge_pools, pools.schema)
