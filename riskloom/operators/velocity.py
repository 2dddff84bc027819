"""Payment velocity: the number of payments in the same grid cell over the past hour.

The data can be heavily skewed. Null is treated as a regular cell value, so all payments without
coordinates share one cell, and feeds with hourly timestamps put many rows in a single second of it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from riskloom.functions.clock import HOUR, to_epoch_seconds
from riskloom.functions.geo import snap_to_grid
from riskloom.functions.numbers import floor_div
from riskloom.operators.hot_keys import HotKeys
from riskloom.operators.lookup import GROUP_ROWS, GroupLookup
from riskloom.operators.sieve import apply_bloom_filter
from riskloom.operators.trailing import SECOND, with_trailing_sums
from riskloom.schemas import PAYMENT_KEY
from riskloom.scratch import materialize

VELOCITY_HORIZON = HOUR
CELL = ("lat_grid", "long_grid")
_CELL_SECOND = (*CELL, SECOND)
_CELL_HOUR = (*CELL, "_hour")


def cell_and_second_columns() -> dict[str, Column]:
    """Return expressions for the cardholder's home grid cell and the payment's epoch second."""
    return {
        "lat_grid": snap_to_grid(col("lat")),
        "long_grid": snap_to_grid(col("lon")),
        SECOND: to_epoch_seconds(col("ts")),
    }


def with_cell_sums(
    payments: DataFrame,
    measures: Mapping[str, Column],
    sums: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add each payment's grid cell and trailing sums over that cell.

    ``measures`` are integer aggregates per cell and second; see ``with_trailing_sums`` for
    ``sums``. The window functions run only on these narrow aggregates.
    """
    keyed = payments.withColumns(cell_and_second_columns())
    cell_sums = with_trailing_sums(
        _aggregate_per_second(keyed, measures), CELL, sums
    ).drop(*measures)
    return GroupLookup(cell_sums, _CELL_SECOND).add_to(keyed).drop(SECOND)


def with_velocity(payments: DataFrame, horizon: int = VELOCITY_HORIZON) -> DataFrame:
    """Add the grid cell and ``tx_velocity``, which includes the payment and others in its second.

    Payments with a null timestamp count only towards each other, within their cell. The counts are
    materialized eagerly, so the result can be reread or filtered without recomputing them.
    """
    keyed = payments.withColumns(cell_and_second_columns())
    counts = with_trailing_sums(
        _aggregate_per_second(keyed, {}), CELL, {"tx_velocity": (GROUP_ROWS, horizon)}
    )
    # In low-traffic cells most payments have a velocity of 1 and need no lookup entry.
    velocity_lookup = GroupLookup(counts.filter("tx_velocity > 1"), _CELL_SECOND)
    return velocity_lookup.add_to(keyed).drop(SECOND).fillna({"tx_velocity": 1})


def get_payments_near_changes(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the payments needed to recompute velocity after changes, with an ``affected`` flag.

    ``changes`` has the coordinates and timestamp of every inserted or deleted payment.
    """
    key_cols = cell_and_second_columns()
    keyed = _with_hour(payments.withColumns(key_cols))
    cell_hours = materialize(_get_adjacent_hours(changes.withColumns(key_cols)))
    candidates = apply_bloom_filter(keyed, cell_hours, _CELL_HOUR)
    nearby = HotKeys(keyed, _CELL_HOUR).join(
        candidates, cell_hours, spread_by=PAYMENT_KEY
    )
    return nearby.select(*payments.columns, "affected")


def recompute_velocity(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute velocity for only the payments that ``changes`` may have affected."""
    nearby = materialize(get_payments_near_changes(payments, changes))
    return with_velocity(nearby).filter("affected").drop("affected", *_CELL_SECOND)


def _get_adjacent_hours(changes: DataFrame) -> DataFrame:
    """Return each change's hour and the next as ``affected``, plus the prior hour for lookback."""
    return (
        _with_hour(changes)
        .withColumn("_step", explode(lit([-1, 0, 1])))
        .groupBy(*CELL, (col("_hour") + col("_step")).alias("_hour"))
        .agg((F.max("_step") >= 0).alias("affected"))
    )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("_hour", floor_div(col(SECOND), VELOCITY_HORIZON))


def _aggregate_per_second(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return df.groupBy(*_CELL_SECOND).agg(count("*").alias(GROUP_ROWS), *agg_exprs)
