"""Arithmetic and calendar features for timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofweek, expr, hour, lit, trunc, when

HOUR = 3600
DAY = 24 * HOUR
WEEKEND_DAYS = (1, 7)

# Epoch seconds for 2019-01-01 (the time origin of two feeds) and the valid timestamp bounds.
FEED_START_EPOCH = 1_546_300_800
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def to_epoch_seconds(ts: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down.

    Uses subtraction because Spark's built-in conversions depend on the session time zone.
    """
    return (ts - expr("TIMESTAMP_NTZ'0001-01-01'")).cast("long") + _MIN_EPOCH_SECONDS


def seconds_to_timestamp(seconds: Column, start_epoch: int = 0) -> Column:
    """Convert seconds since ``start_epoch`` to a timestamp, or null if out of range."""
    in_range = seconds.between(
        _MIN_EPOCH_SECONDS - start_epoch, _MAX_EPOCH_SECONDS - start_epoch
    )
    elapsed = (seconds + start_epoch).cast("interval second")
    return when(in_range, expr("TIMESTAMP_NTZ'1970-01-01'") + elapsed)


def feed_seconds_to_timestamp(seconds: Column) -> Column:
    """Convert seconds since the feed start, truncated toward zero, to a timestamp."""
    return seconds_to_timestamp(seconds.try_cast("long"), FEED_START_EPOCH)


def feed_hours_to_timestamp(hours: Column) -> Column:
    """Convert whole hours since the feed start to a timestamp."""
    return seconds_to_timestamp(hours.cast("long") * HOUR, FEED_START_EPOCH)


def before(cutoff_date: date, time_column: str = "ts") -> Column:
    """Check whether a timestamp (default: payment time) precedes the start of ``cutoff_date``."""
    return col(time_column) < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(ts.cast("date"), "month")


def calendar_features(ts: Column) -> dict[str, Column]:
    """Return the hour, day of week (Sunday is 1) and weekend flag (0 for a null timestamp)."""
    weekday = dayofweek(ts)
    return {
        "hour_of_day": hour(ts),
        "day_of_week": weekday,
        "is_weekend": when(weekday.isin(*WEEKEND_DAYS), 1).otherwise(0),
    }
