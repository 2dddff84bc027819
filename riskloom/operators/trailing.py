"""Trailing time windows whose cost is independent of the number of rows in a window.

Spark recomputes a sliding frame for every row and processes each key in one task. These operators
take one pre-aggregated row per key and second and partition it into time blocks, so the block
duration bounds a task's rows per key. Within a block they use only expanding frames, which Spark
computes in a single pass.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lit,
    pmod,
    when,
)

from riskloom.functions.clock import DAY
from riskloom.functions.numbers import floor_div
from riskloom.operators.joins import union_all

SECOND = "second"

Aggregate = Callable[[Column | str], Column]


def with_trailing_sums(
    per_second: DataFrame, keys: Sequence[str], sums: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add sums of integer columns over trailing time windows, inclusive of both bounds.

    ``sums`` maps each output column to (input column, horizon in seconds). A row with a null
    ``SECOND`` gets only its own value.
    """
    max_horizon = max(horizon for _, horizon in sums.values())
    block_seconds = max(max_horizon, DAY)
    second = col(SECOND)
    # Replicate rows near the end of a block into the next block, whose windows also cover them.
    in_overlap = pmod(second, block_seconds) >= block_seconds - max_horizon
    shifts = when(in_overlap, lit([0, 1])).otherwise(lit([0]))
    replicated = per_second.withColumn("_shift", explode(shifts))
    replicated = replicated.withColumn(
        "_block", floor_div(second, block_seconds) + col("_shift")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(SECOND)

    def cumulative_sum(column: str, offset: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(column).over(frame), lit(0))

    output_cols = {
        name: when(second.isNull(), col(column)).otherwise(
            cumulative_sum(column, Window.currentRow)
            - cumulative_sum(column, -horizon - 1)
        )
        for name, (column, horizon) in sums.items()
    }
    return (
        replicated.withColumns(output_cols)
        .filter(col("_shift") == 0)
        .drop("_shift", "_block")
    )


def with_prior_aggregates(
    per_second: DataFrame,
    keys: Sequence[str],
    days: int,
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``prior_x`` aggregates over the last ``days`` days, excluding the current second.

    Each is null if the window is empty. ``previous_second`` is the key's latest earlier second,
    with no lookback limit. A window combines three parts: the current day so far, the full days
    before it, and the remainder of the day on which it starts. Nothing is subtracted, so maxima are
    supported and a very large value causes no rounding error in later sums.
    """
    agg_fns: dict[str, Aggregate] = dict.fromkeys(sum_cols, F.sum) | dict.fromkeys(
        max_cols, F.max
    )
    dated = per_second.withColumns(
        {"_day": floor_div(col(SECOND), DAY), "_clock": pmod(SECOND, DAY)}
    )
    # Emit each row for its own day (shift 0) and for the day whose windows start on that day.
    replicated = dated.withColumn("_shift", explode(lit([0, days])))
    replicated = replicated.withColumn("_day", col("_day") + col("_shift"))
    combined = union_all(
        [replicated, _aggregate_prior_days(dated, keys, days, agg_fns)]
    )

    day_window = Window.partitionBy(*keys, "_day")
    preceding_window = day_window.orderBy("_clock").rangeBetween(
        Window.unboundedPreceding, -1
    )
    rest_of_day_window = day_window.orderBy(desc("_clock")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    is_unshifted = col("_shift") == 0
    output_cols = {
        "previous_second": F.max(when(is_unshifted, col(SECOND))).over(preceding_window)
    }
    for name, agg_fn in agg_fns.items():
        recent_agg = agg_fn(when(is_unshifted, col(name))).over(preceding_window)
        first_day_agg = agg_fn(when(~is_unshifted, col(name))).over(rest_of_day_window)
        merged = (
            coalesce(recent_agg + first_day_agg, recent_agg, first_day_agg)
            if name in sum_cols
            else greatest(recent_agg, first_day_agg)
        )
        output_cols[f"prior_{name}"] = merged
    return (
        combined.withColumns(output_cols)
        .filter(is_unshifted & (col("_clock") >= 0))
        .select(*per_second.columns, *output_cols)
    )


def _aggregate_prior_days(
    df: DataFrame, keys: Sequence[str], days: int, agg_fns: Mapping[str, Aggregate]
) -> DataFrame:
    """Aggregate the preceding days into one row per key and day, which sorts first in that day."""
    daily = df.groupBy(*keys, "_day").agg(
        F.max(SECOND).alias(SECOND),
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()),
    )
    key_window = Window.partitionBy(*keys).orderBy("_day")
    full_days_window = key_window.rangeBetween(1 - days, -1)
    return daily.select(
        *keys,
        "_day",
        lit(-1).alias("_clock"),
        lit(0).alias("_shift"),
        lag(SECOND).over(key_window).alias(SECOND),
        *(
            agg_fn(name).over(full_days_window).alias(name)
            for name, agg_fn in agg_fns.items()
            if days > 1
        ),
    )
