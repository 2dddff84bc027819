"""Join materialized group aggregates to rows without shuffling the rows of hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from riskloom.operators.joins import BROADCAST_ROWS, null_safe_join
from riskloom.scratch import materialize

GROUP_ROWS = "_group_rows"


class GroupLookup:
    """A materialized lookup table, one row per group, that picks a join strategy by group size.

    A key is hot if it accounts for at least ``1 / BROADCAST_ROWS`` of all rows, so there are at
    most ``BROADCAST_ROWS`` hot keys. Their aggregates are broadcast, and their rows are neither
    shuffled nor sorted. Only the remaining rows go through a regular join, which has no skew.

    ``aggregates_df`` must include each group's row count in the ``GROUP_ROWS`` column.
    """

    def __init__(self, aggregates_df: DataFrame, keys: Sequence[str]):
        self.figures = materialize(aggregates_df)
        self.keys = list(keys)
        size_stats = self.figures.agg(count("*"), F.sum(GROUP_ROWS), F.max(GROUP_ROWS))
        self.groups, self.rows, self.largest = size_stats.first()

    def add_to(self, df: DataFrame) -> DataFrame:
        """Left-join the group aggregates to ``df``. Unmatched rows get nulls."""
        if self.groups <= BROADCAST_ROWS:
            return self._join(df, broadcast(self.figures), "left")
        if self.largest * BROADCAST_ROWS < self.rows:
            return self._join(df, self.figures, "left")

        is_hot = col(GROUP_ROWS) >= self.rows / BROADCAST_ROWS
        hot_groups = broadcast(self.figures.filter(is_hot))
        remaining_df = self._join(df, hot_groups, "left_anti")
        return self._join(df, hot_groups, "inner").unionByName(
            self._join(remaining_df, self.figures.filter(~is_hot), "left")
        )

    def _join(self, df: DataFrame, aggregates_df: DataFrame, how: str) -> DataFrame:
        return null_safe_join(df, aggregates_df.drop(GROUP_ROWS), self.keys, how)
