"""Running sums, row numbers and lag/lead values for groups that may be too large for one task.

Rows are range-partitioned by (group, order) into evenly sized blocks, regardless of group sizes
and value distribution. Window functions run within a block. Only groups that span a block boundary
need data from other blocks, and only one summary row per group and block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from riskloom.operators.joins import null_safe_join
from riskloom.scratch import materialize
from riskloom.session import get_shuffle_partitions

BLOCK, POSITION = "_block", "_position"
# A position is the block number followed by this many bits of row number within the block.
BLOCK_BITS = 33

_SORT_KEY = "_place"
_SAMPLES_PER_BLOCK = 32

SortOrder = Sequence[Column | str]


def sort_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Sort by ``keys`` and ``order_by``, adding ``BLOCK`` and an increasing ``POSITION``.

    The result is materialized because block boundaries are sampled and must not change
    between reads.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_cols = {
        BLOCK: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def number_rows(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add ``row_no``, the 1-based row number in each group, and ``group_rows``, the group size."""
    blocks = sort_into_blocks(df, keys, order_by)
    across_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    rows_before = F.sum("_rows").over(_so_far(across_blocks)) - col("_rows")
    block_offsets = (
        blocks.groupBy(*keys, BLOCK)
        .agg(count("*").alias("_rows"), F.min(POSITION).alias("_start"))
        .select(
            *keys,
            BLOCK,
            (rows_before + 1 - col("_start")).alias("_shift"),
            F.sum("_rows").over(_unbounded_window(across_blocks)).alias("group_rows"),
        )
    )
    return null_safe_join(blocks, block_offsets, [*keys, BLOCK], "left").select(
        *df.columns, (col(POSITION) + col("_shift")).alias("row_no"), "group_rows"
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and lag/lead values per group, with one shuffle and one sort of the rows.

    Each column ``x`` in ``sums`` produces ``x_so_far``, which includes the current row, and
    ``x_total``. The columns in ``previous`` (lag) and ``following`` (lead) are returned in structs
    of those two names, which are null for a group's first and last row respectively.
    """
    # Break ties on the lag/lead columns, so adjacent blocks agree on the rows at their boundary.
    order_by = list(dict.fromkeys([*order_by, *previous, *following]))
    blocks, is_boundary_group = assign_blocks(df, keys, order_by)
    direction, first_by, last_by = (
        (desc, max_by, min_by) if descending else (asc, min_by, max_by)
    )
    across_blocks = Window.partitionBy(*keys).orderBy(direction(BLOCK))
    within_block = Window.partitionBy(*keys, BLOCK).orderBy(*map(direction, order_by))
    block_aggs: dict[str, Column] = {}
    cross_block_cols: dict[str, Column] = {}
    output_cols: dict[str, Column] = {}

    for name in sums:
        block_aggs[name] = F.sum(name)
        cross_block_cols[f"_{name}_before"] = F.sum(name).over(_before(across_blocks))
        cross_block_cols[f"_{name}_all"] = F.sum(name).over(
            _unbounded_window(across_blocks)
        )
        prior_sum = coalesce(f"_{name}_before", lit(0))
        output_cols[f"{name}_so_far"] = prior_sum + F.sum(name).over(
            _so_far(within_block)
        )
        output_cols[f"{name}_total"] = coalesce(
            f"_{name}_all", F.sum(name).over(_unbounded_window(within_block))
        )
    for name, columns, boundary_agg, offset_fn in (
        ("previous", previous, last_by, lag),
        ("following", following, first_by, lead),
    ):
        if columns:
            block_aggs[name] = boundary_agg(struct(*columns), struct(*order_by))
            cross_block_cols[f"_{name}"] = offset_fn(name).over(across_blocks)
            output_cols[name] = coalesce(
                offset_fn(struct(*columns)).over(within_block), f"_{name}"
            )

    boundary_groups = (
        blocks.filter(is_boundary_group)
        .groupBy(*keys, BLOCK)
        .agg(*_alias_columns(block_aggs))
        .select(*keys, BLOCK, *_alias_columns(cross_block_cols))
    )
    # Only a block's first and last group can span a boundary, so at most two rows per block.
    joined = null_safe_join(blocks, broadcast(boundary_groups), [*keys, BLOCK], "left")
    return joined.select(*df.columns, *_alias_columns(output_cols))


def assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the materialized rows with ``BLOCK``, and a predicate for groups on a block boundary.

    No shuffle is needed: each row's block is found by binary search over the boundaries. The search
    uses one projection per step because Spark has no codegen for higher-order function loops.
    """
    materialized = materialize(df)
    blocks = materialized.withColumns(
        {_SORT_KEY: struct(*keys, *order_by), BLOCK: lit(0)}
    )
    boundaries, boundary_hashes = _sample_block_boundaries(
        blocks, keys, materialized.count()
    )
    for bit in reversed(range(len(boundary_hashes).bit_length())):
        reached_boundary = get(boundaries, col(BLOCK) + (2**bit - 1)) <= col(_SORT_KEY)
        blocks = blocks.withColumn(
            BLOCK, col(BLOCK) + when(reached_boundary, 2**bit).otherwise(0)
        )
    return blocks.drop(_SORT_KEY), xxhash64(lit(0), *keys).isin(boundary_hashes)


def _sample_block_boundaries(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> tuple[Column, list[int]]:
    """Return the block boundaries as a sorted constant array, and the hashes of their group keys.

    Boundaries are evenly spaced, about one per shuffle partition. Sampling them affects only
    partitioning, not results.
    """
    sample_interval = max(
        row_count // (_SAMPLES_PER_BLOCK * get_shuffle_partitions(df.sparkSession)), 1
    )
    sample = sort_array(collect_set(_SORT_KEY))
    boundaries = F.filter(
        sample, lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0
    )

    def parse_boundaries(json_col: Column) -> Column:
        return sort_array(from_json(json_col, ArrayType(df.schema[_SORT_KEY].dataType)))

    def hash_group_keys(boundary: Column) -> Column:
        return xxhash64(lit(0), *(boundary[key] for key in keys))

    boundaries_json, boundary_hashes = (
        df.filter(xxhash64(_SORT_KEY) % sample_interval == 0)
        .agg(to_json(boundaries).alias("text"))
        .select("text", transform(parse_boundaries(col("text")), hash_group_keys))
        .first()
    )
    return parse_boundaries(lit(boundaries_json)), boundary_hashes


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
