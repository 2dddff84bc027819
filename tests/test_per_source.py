"""Tests for the materialized intermediates and training data of per-source models."""

import random

import pytest

from riskloom.operators import lookup
from riskloom.plans.experiments import per_source
from riskloom.plans.experiments.holdout import train_leak_free
from riskloom.scratch import materialize
from riskloom.sources.feeds import ANON, CARD, WALLET
from tests.odd_rows import write_table


@pytest.fixture
def feed_data(tmp_path):
    """Write synthetic payment feeds and return their directory. Only the wallet feed has fraud."""
    rng = random.Random(7)
    card_rows = [
        {
            "trans_num": f"t{n}",
            "trans_date_trans_time": f"2019-01-01 10:{n:02}:00",
            "is_fraud": 0,
        }
        | {"card_id": rng.choice([1, 2, None]), "amt": rng.random()}
        for n in range(40)
    ]
    anon_rows = [
        {"time_sec": float(n), "v1": rng.random(), "class_label": 0} for n in range(30)
    ]
    wallet_rows = [
        {
            "step": n % 3,
            "name_orig": f"C{n}",
            "name_dest": rng.choice(["M1", "M2", None]),
        }
        | {"amount": rng.random() + n % 2 / 2, "is_fraud": n % 2}
        for n in range(90)
    ]
    for feed, records in {
        CARD: card_rows * 2,
        ANON: anon_rows,
        WALLET: wallet_rows * 2,
    }.items():
        write_table(tmp_path, feed.table, records)
    return str(tmp_path)


def test_sources_are_materialized_separately_and_train_one_shared_model(
    spark, feed_data, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    monkeypatch.setattr(per_source, "materialize", spy_materialize)
    # Simulate a large feed, where only the velocities of high-volume seconds are broadcast.
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 10)

    scored_rows = per_source.train_source_models(spark, feed_data).collect()

    measurement_row_counts = [
        df.count() for df in materialized_dfs if "v28" in df.schema.simpleString()
    ]
    feature_row_counts = [
        df.count() for df in materialized_dfs if "tx_velocity" in df.columns
    ]
    assert set(measurement_row_counts) == {30}
    assert sorted(feature_row_counts) == [30, 40, 90]
    assert all(
        (row.own_probability is None) != (row.source_tag == "paysim")
        for row in scored_rows
    )
    baseline_rows = train_leak_free(spark, feed_data).collect()
    assert sorted(row[:7] for row in scored_rows) == sorted(
        row[:7] for row in baseline_rows
    )
