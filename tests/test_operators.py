"""Tests comparing the skew-safe operators with brute-force results on data with a hot key."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from riskloom.functions.clock import DAY
from riskloom.operators import hot_keys, lookup
from riskloom.operators.components import connected_components
from riskloom.operators.duplicates import deduplicate_by_max, number_duplicates
from riskloom.operators.hot_keys import HotKeys, salted_inner_join
from riskloom.operators.isotonic import fit_isotonic_rates
from riskloom.operators.joins import null_safe_join, with_group_aggregates
from riskloom.operators.lookup import GROUP_ROWS, GroupLookup
from riskloom.operators.ordered import (
    BLOCK,
    assign_blocks,
    number_rows,
    scan_groups,
    sort_into_blocks,
)
from riskloom.operators.random_walk import random_walk_with_restart
from riskloom.operators.trailing import with_prior_aggregates, with_trailing_sums
from riskloom.operators.velocity import recompute_velocity, with_velocity
from riskloom.schemas import PAYMENTS
from riskloom.session import create_small_df
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("spread_out")

KEYS = ["hot"] * 6 + [None, "", "rare"]
KEYED_SCHEMA = "key string, place long, value long"


def make_keyed_rows(positions):
    rng = random.Random(1)
    return [(rng.choice(KEYS), position, rng.randint(-9, 99)) for position in positions]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_small_df(spark, [(None, 1), ("", 2)], "key string, a int")
    right_df = create_small_df(spark, [(None, 3), ("x", 4)], "key string, b int")

    joined_df = null_safe_join(left_df, right_df, ["key"], "full")

    assert_same_rows(joined_df, [(None, 1, 3), ("", 2, None), ("x", None, 4)])


def test_group_aggregates_are_added_to_every_row(spark):
    rows = make_keyed_rows(range(600))

    result = with_group_aggregates(
        create_small_df(spark, rows, KEYED_SCHEMA),
        ["key"],
        [F.sum("value").alias("total")],
        ["place"],
    )

    expected = [
        (*row, sum(r[2] for r in group))
        for group in group_by_key(rows)
        for row in group
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("limit", "joins"),
    [
        (99, {"BroadcastHashJoin"}),
        (2, {"BroadcastHashJoin", "SortMergeJoin"}),
        (1, {"SortMergeJoin"}),
    ],
)
def test_group_lookup_adds_aggregates_with_every_join_strategy(
    spark, monkeypatch, limit, joins
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", limit)
    rows = make_keyed_rows(range(300))
    df = create_small_df(spark, rows, KEYED_SCHEMA)
    aggregates_df = df.groupBy("key").agg(
        F.count("*").alias(GROUP_ROWS), F.sum("value").alias("sum")
    )

    result = GroupLookup(aggregates_df.filter("NOT key <=> 'rare'"), ["key"]).add_to(df)

    plan = get_physical_plan(result)
    totals = {
        g[0][0]: sum(row[2] for row in g)
        for g in group_by_key(rows)
        if g[0][0] != "rare"
    }
    assert {
        join for join in ("BroadcastHashJoin", "SortMergeJoin") if join in plan
    } == joins
    assert_same_rows(result, [(*row, totals.get(row[0])) for row in rows])


def test_hot_key_join_spreads_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_MIN_ROWS", 300)
    rows = make_keyed_rows(range(1000))
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("absent", 4)]
    df = create_small_df(spark, rows, KEYED_SCHEMA)

    skewed_keys = HotKeys(df, ["key"])
    joined_df = skewed_keys.join(
        df, create_small_df(spark, lookup_rows, "key string, figure int"), ["place"]
    )

    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert len(skewed_keys.hashes) == 1
    assert max(partition_sizes.values()) < partition_sizes.total() / 3
    assert_same_rows(
        joined_df,
        [(*row, n) for row in rows for key, n in lookup_rows if key == row[0]],
    )


def test_large_group_is_spread_across_configured_shuffle_partitions(spark):
    df = spark.range(5000, numPartitions=2).selectExpr("id", "id div 5000 AS key")

    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        result = with_group_aggregates(
            df, ["key"], [F.count("*").alias("size")], ["id"]
        )
        partition_group_sizes = set(
            collect_sorted_rows(result.select(spark_partition_id(), "size"))
        )

    assert len(partition_group_sizes) > 90
    assert {size for _, size in partition_group_sizes} == {5000}


def test_salted_join_balances_key_skewed_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "TILE_ROWS", 10)
    input_dfs = [
        spark.range(101).selectExpr(f"id AS {name}", "id div 100 AS key")
        for name in "ab"
    ]

    pairs = collect_sorted_rows(
        salted_inner_join(*input_dfs, ["key"]).select("a", "b", spark_partition_id())
    )

    assert len({pair[:2] for pair in pairs}) == len(pairs) == 100 * 100 + 1
    assert (
        max(Counter(partition_id for _, _, partition_id in pairs).values())
        < len(pairs) / 4
    )


def test_deduplicate_by_max_keeps_entire_max_row(spark):
    rows = [("a", None, 9), ("a", 1, None), ("a", 1, 0), (None, 2, 1), (None, 2, 1)]

    deduplicated_df = deduplicate_by_max(
        create_small_df(spark, rows, KEYED_SCHEMA), ["key"], ["place", "value"]
    )

    assert_same_rows(deduplicated_df, [("a", 1, 0), (None, 2, 1)])


def test_deduplicate_by_max_applies_group_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("key", col("id") % 2)

    _, _, before_shuffle = get_physical_plan(
        deduplicate_by_max(df, ["key"], ["id"])
    ).partition("Exchange")

    assert "WindowGroupLimit" in before_shuffle


def test_duplicates_are_numbered_across_partitions(spark):
    rows = [("a", 1, 1)] * 25 + [(None, None, None)] * 10 + [("b", 1, 1)]

    numbered_df = number_duplicates(
        create_small_df(spark, rows, KEYED_SCHEMA), chunk=10
    )

    expected = [
        (*row, n + 1) for row, count in Counter(rows).items() for n in range(count)
    ]
    assert_same_rows(numbered_df, expected)


def test_skewed_group_is_split_into_balanced_blocks(spark):
    df = create_small_df(spark, make_keyed_rows(range(800)), KEYED_SCHEMA)

    blocks_df = sort_into_blocks(df, ["key"], ["place"])

    block_sizes = [
        size for _, size in collect_sorted_rows(blocks_df.groupBy(BLOCK).count())
    ]
    assert len(block_sizes) == 8
    assert max(block_sizes) < 200


def test_balanced_blocks_are_assigned_without_shuffle(spark):
    df = create_small_df(spark, make_keyed_rows(range(800)), KEYED_SCHEMA)

    blocks_df, _ = assign_blocks(df, ["key"], ["place"])

    block_ids = [row[BLOCK] for row in blocks_df.orderBy("key", "place").collect()]
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) < 200
    assert "Exchange" not in get_physical_plan(blocks_df)


def test_row_numbers_are_consecutive_across_blocks(spark):
    rows = make_keyed_rows(range(300))

    numbered_df = number_rows(
        create_small_df(spark, rows, KEYED_SCHEMA), ["key"], ["place"]
    )

    expected = [
        (*row, n, len(g))
        for g in group_by_key(rows)
        for n, row in enumerate(g, start=1)
    ]
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_lag_and_lead_span_block_boundaries(spark, descending):
    rows = make_keyed_rows(range(300))

    result = scan_groups(
        create_small_df(spark, rows, KEYED_SCHEMA),
        ["key"],
        ["place"],
        descending=descending,
        sums=["value"],
        previous=["place"],
        following=["place"],
    ).select(
        "key",
        "place",
        "value_so_far",
        "value_total",
        "previous.place",
        "following.place",
    )

    expected = []
    for sorted_group in group_by_key(rows):
        group = sorted_group[::-1] if descending else sorted_group
        positions = [None, *(row[1] for row in group), None]
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row[:2], sums[n], sums[-1], positions[n], positions[n + 2])
            for n, row in enumerate(group)
        ]
    assert_same_rows(result, expected)


def make_day_boundary_seconds():
    offsets = (-3601, -3600, -601, -600, -1, 0, 1, 599, 600, 3600, 40_000)
    return [
        day * DAY + offset
        for day in (-8, -7, -1, 0, 1, 2, 3, 7, 8, 14)
        for offset in offsets
    ]


@pytest.mark.parametrize("horizons", [(600, 3600), (600, 7 * DAY)])
def test_trailing_sum_window_bounds_are_inclusive(spark, horizons):
    rows = make_keyed_rows(make_day_boundary_seconds())
    per_second_df = create_small_df(spark, rows, "key string, second long, value long")

    result = with_trailing_sums(
        per_second_df, ["key"], {f"last_{h}": ("value", h) for h in horizons}
    )

    expected = [
        (*row, *(sum(r[2] for r in group if 0 <= row[1] - r[1] <= h) for h in horizons))
        for group in group_by_key(rows)
        for row in group
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("days", [1, 7])
def test_prior_aggregates_include_only_earlier_seconds(spark, days):
    rows = make_keyed_rows(make_day_boundary_seconds())
    per_second_df = create_small_df(spark, rows, "key string, second long, value long")

    result = with_prior_aggregates(
        per_second_df.withColumn("peak", col("value")),
        ["key"],
        days,
        ["value"],
        ["peak"],
    )

    expected = []
    for group in group_by_key(rows):
        for n, (key, second, _) in enumerate(group):
            window_values = [
                value
                for _, prior_second, value in group[:n]
                if second - prior_second <= days * DAY
            ]
            aggregates = (
                (sum(window_values), max(window_values))
                if window_values
                else (None, None)
            )
            expected.append((key, second, group[n - 1][1] if n else None, *aggregates))
    assert_same_rows(result.drop("value", "peak"), expected)


def test_velocity_counts_trailing_hour_per_grid_cell(spark):
    cases = {
        "first": (0.9, 1.005, 1),
        "an hour later": (3600.1, 1.01, 3),
        "same second": (3600.9, 1.014, 3),
        "a second too late": (3601, 1.01, 3),
        "next cell": (3600, 1.004, 1),
        "no place": (3600, None, 1),
        "off the map": (3600, 1e300, 1),
        "just north": (3600, 0.001, 2),
        "just south": (3600, -0.001, 2),
        "no time": (None, 1.01, 2),
        "no time either": (None, 1.01, 2),
    }
    payments_df = create_df(
        spark,
        PAYMENTS,
        [
            {"transaction_id": name, "ts": at(s), "lat": lat}
            for name, (s, lat, _) in cases.items()
        ],
    )

    velocity_df = with_velocity(payments_df).select("transaction_id", "tx_velocity")

    assert dict(collect_sorted_rows(velocity_df)) == {
        name: case[2] for name, case in cases.items()
    }


def test_recompute_velocity_covers_affected_rows_with_small_margin(spark):
    records = [
        {"transaction_id": f"{lat}/{n}", "ts": at(n * 1000), "lat": lat}
        for lat in (1.0, None)
        for n in range(40)
    ]
    payments_df = create_df(spark, PAYMENTS, records)
    changes_df = create_df(spark, PAYMENTS, [records[60]])

    recomputed_df = recompute_velocity(payments_df, changes_df).select(
        "transaction_id", "tx_velocity"
    )

    assert_same_rows(recomputed_df, [(f"None/{n}", 4) for n in range(18, 26)])


def test_connected_components_span_long_chains_and_hubs(spark):
    nodes = random.Random(2).sample(range(1000), 40)
    chain_edges = list(zip(nodes, nodes[1:], strict=False))
    hub_edges = [(2000, spoke) for spoke in range(1500, 1600)]
    edges_df = create_small_df(
        spark, [*chain_edges, *hub_edges, *hub_edges, (3000, 3000)], "a int, b int"
    )

    components_df = connected_components(edges_df)

    expected = [(node, min(nodes)) for node in nodes]
    assert_same_rows(
        components_df, expected + [(n, 1500) for n in (2000, *range(1500, 1600))]
    )


@pytest.mark.parametrize("iterations", [1, 6, 7])
def test_random_walk_matches_power_iteration(spark, iterations):
    rng, num_nodes = random.Random(3), 32
    edges = {(rng.choice([0, 0, *range(20)]), rng.randrange(30)) for _ in range(150)}
    edges |= {(30, 0), (31, 21)}
    seeds = sorted({recipient for _, recipient in edges if recipient % 7 == 0})
    edges_df = create_small_df(
        spark,
        [(sender, recipient, recipient in seeds) for sender, recipient in edges],
        "sender int, recipient int, seeds_recipient boolean",
    )

    result = random_walk_with_restart(edges_df, iterations, 0.85, edges_per_lane=4)

    out_degree = Counter(sender for sender, _ in edges)
    mass = restart = np.isin(range(num_nodes), seeds) / len(seeds)
    for _ in range(iterations):
        propagated = np.zeros(num_nodes)
        for sender, recipient in edges:
            propagated[recipient] += 0.85 * mass[sender] / out_degree[sender]
        mass = propagated + (1 - propagated.sum()) * restart
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(
        result, [(node, node in seeds, float(mass[node])) for node in nodes]
    )


def test_isotonic_rates_match_minimax_formula(spark):
    rng = random.Random(4)
    rows = [
        (key, position, rng.randint(0, 1 + position // 15), 6)
        for key, position, _ in make_keyed_rows(range(70))
    ]
    df = create_small_df(spark, rows, "key string, place long, hits long, trials long")

    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        fitted = collect_sorted_rows(
            fit_isotonic_rates(df, ["key"], "place", "hits", "trials")
        )

    expected = {}
    for group in group_by_key(rows):
        cum_hits = [0, *accumulate(row[2] for row in group)]
        for n, row in enumerate(group):
            expected[row] = max(
                min(
                    Fraction(cum_hits[j] - cum_hits[i], 6 * (j - i))
                    for j in range(n + 1, len(cum_hits))
                )
                for i in range(n + 1)
            )
    assert_same_rows(fitted, [(*row, float(rate)) for row, rate in expected.items()])
