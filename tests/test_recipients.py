"""Tests that recipient activity keeps partition sizes bounded as the feed grows."""

from pyspark.sql.functions import spark_partition_id

from riskloom.operators import hot_keys
from riskloom.plans.features.recipients import compute_recipient_activity
from riskloom.schemas import WALLET_FEED
from tests.support import assert_same_rows, create_df


def test_partition_count_scales_with_feed_size(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "CHAIN_ROWS", 40)
    recipients = [f"recipient {n}" for n in range(400)]
    payments = [
        {"name_dest": name, "name_orig": "sender", "step": step, "amount": 1.0}
        for name in recipients
        for step in (0, 23, 24)
    ]

    activity_df = compute_recipient_activity(create_df(spark, WALLET_FEED, payments))
    rows = activity_df.withColumn("task", spark_partition_id()).collect()

    expected_stats = [(0, 1, 1, 100), (23, 2, 1, 200), (24, 2, 1, 200)]
    assert_same_rows(
        [row[:-1] for row in rows],
        [(name, *stats) for name in recipients for stats in expected_stats],
    )
    assert len({row.task for row in rows}) >= len(payments) / 40
