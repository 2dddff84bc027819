"""Rounding, division and sum helpers with explicit edge-case handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)


def round_to_hundredths(value: Column) -> Column:
    """Convert to whole hundredths, rounding decimal ties away from zero: 1.005 gives 101.0.

    Decimal rounding needs a slow string conversion, so it is only used for values near a tie.
    """
    scaled = value * 100
    rounded = rint(scaled)
    is_far_from_tie = F.abs(scaled - rounded) < 0.49
    return when(is_far_from_tie, rounded).otherwise(rint(F.round(value, 2) * 100))


def to_int_hundredths(value: Column) -> Column:
    """Apply :func:`round_to_hundredths` and cast to long so that cents sum exactly."""
    return round_to_hundredths(value).cast("long")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding down even for negative values."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column, where: Column | None = None) -> Column:
    """Sum the values in rows matching ``where``, returning 0 if there are none."""
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
