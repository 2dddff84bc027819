"""DataFrame operators that preserve parallelism under heavy key skew.

There are three ways to attach per-key values to rows:

- ``joins.with_group_aggregates`` for aggregates of the same DataFrame that are needed once;
- ``lookup.GroupLookup`` when materializing the values avoids shuffling most rows;
- ``hot_keys.HotKeys`` and ``hot_keys.join_materialized`` when the values come from another table.
"""
