"""Tests for Bloom filtering: stored rows unaffected by a batch are scanned but not shuffled."""

import pytest

from riskloom.operators import sieve
from riskloom.operators.hot_keys import HotKeys
from riskloom.operators.sieve import apply_bloom_filter
from riskloom.operators.velocity import get_payments_near_changes
from riskloom.schemas import PAYMENTS
from riskloom.session import create_small_df
from tests.support import at, create_df, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.mark.parametrize(
    ("max_words", "most_rows"), [(sieve.MAX_WORDS, 300), (1, 5001)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_rows
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    keys = [(None,), *((n,) for n in range(5000))]
    df, filter_keys_df = (
        create_small_df(spark, rows, "key long") for rows in (keys, keys[:200])
    )

    filtered_rows = collect_sorted_rows(apply_bloom_filter(df, filter_keys_df, ["key"]))

    assert set(keys[:200]) <= set(filtered_rows)
    assert len(filtered_rows) <= most_rows


def test_bloom_filter_does_not_shuffle_probe_side(spark):
    plan = get_physical_plan(
        apply_bloom_filter(spark.range(1000), spark.range(10), ["id"])
    )

    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_payments_far_from_changes_are_filtered_before_join(spark, monkeypatch):
    original_join = HotKeys.join
    join_input_counts = []

    def spy_join(self, df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_join(self, df, *args, **kwargs)

    monkeypatch.setattr(HotKeys, "join", spy_join)
    records = [
        {"transaction_id": f"p{n}", "ts": at(3600 * n), "lat": 0.0} for n in range(1000)
    ]
    changes_df = create_df(spark, PAYMENTS, [records[5] | {"lat": -0.001}])

    nearby_df = get_payments_near_changes(
        create_df(spark, PAYMENTS, records), changes_df
    )

    affected_by_id = dict(
        collect_sorted_rows(nearby_df.select("transaction_id", "affected"))
    )
    assert affected_by_id == {"p4": False, "p5": True, "p6": True}
    assert sum(join_input_counts) < 50
