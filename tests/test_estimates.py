"""Check sampling and estimation jobs against exact values."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import product

import pytest

from riskloom.plans.features.training_sets import rebalance_to_parity, sample_and_split
from riskloom.plans.monitoring.calibration import calibrate_scores
from riskloom.plans.profiles.accounts import distinct_senders
from riskloom.plans.profiles.amounts import QUANTILES_PER_MILLE, amount_quantiles
from riskloom.sources.feeds import FEEDS
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sql import load_statement
from tests.odd_rows import write_table
from tests.support import assert_same_rows, at, collect_sorted_rows, query_duckdb


def test_split_assignment_depends_only_on_transaction_id(spark, tmp_path):
    def assign_subsets(ids):
        records = [
            {"transaction_id": txn_id, "ts": at(n)} for n, txn_id in enumerate(ids)
        ]
        write_table(tmp_path, "txn_history", records)
        split_df = sample_and_split(spark, str(tmp_path))
        return set(collect_sorted_rows(split_df.select("transaction_id", "subset")))

    ids = [None, "", *map(str, range(10_000))]
    assignments = assign_subsets(ids * 2)

    assert len(assignments) == len(ids)
    assert assign_subsets(ids[::-3]) <= assignments
    for name, fraction in (("train", 0.12), ("test", 0.03), ("unused", 0.85)):
        size = sum(subset == name for _, subset in assignments)
        assert abs(size - fraction * len(ids)) < 5 * math.sqrt(
            len(ids) * fraction * (1 - fraction)
        )


@pytest.mark.parametrize(("legit", "frauds"), [(1000, 80), (30, 100), (5, 0)])
def test_minority_class_is_oversampled_to_parity(
    spark, tmp_path, caplog, legit, frauds
):
    caplog.set_level("INFO", "riskloom")
    labels = [0] * legit + [1] * frauds + [None, -1]
    records = [{"ts": at(n), "fraud_label": label} for n, label in enumerate(labels)]
    write_table(tmp_path, "txn_history", records)

    balanced_pdf = rebalance_to_parity(
        spark, str(tmp_path), str(tmp_path / "out")
    ).toPandas()

    classes = balanced_pdf.groupby("fraud_label")
    stored_df = Lakehouse(spark, str(tmp_path / "out")).table("balanced").read()
    assert dict(collect_sorted_rows(stored_df.groupBy("fraud_label").count())) == dict(
        classes.copies.sum()
    )
    class_sizes = classes.copies.sum()
    assert (
        f"{class_sizes[0]} honest rows to {class_sizes.get(1, 0)} fraud rows"
        in caplog.text
    )
    for _, class_pdf in classes:
        ratio = max(legit, frauds) / len(class_pdf)
        assert set(class_pdf.copies) <= {math.floor(ratio), math.ceil(ratio)}
        assert abs(class_pdf.copies.sum() - max(legit, frauds)) <= 3 * math.sqrt(
            len(class_pdf)
        )
        assert class_pdf.class_weight.sum() == pytest.approx(
            (legit + frauds) / len(classes)
        )


def test_approximate_quantiles_are_within_rank_tolerance(spark, training_data):
    estimates = amount_quantiles(spark, training_data).collect()

    amounts = {"all": []}
    for feed in FEEDS:
        column = feed.amount_column
        amounts_sql = f"SELECT {column} FROM {feed.table} WHERE NOT isnan({column})"
        amounts[feed.source_tag] = sorted(
            query_duckdb(training_data, amounts_sql).column(0).to_pylist()
        )
        amounts["all"] = sorted(amounts["all"] + amounts[feed.source_tag])
    assert sorted(row[:2] for row in estimates) == sorted(
        product(amounts, QUANTILES_PER_MILLE)
    )
    for tag, per_mille, count, estimate in estimates:
        min_rank = bisect_left(amounts[tag], estimate) + 1
        max_rank = bisect_right(amounts[tag], estimate)
        tolerance = count / 2000 + 1
        assert count == len(amounts[tag])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance


def test_distinct_sender_estimates_are_within_five_percent(spark, tmp_path):
    senders = {
        -1: [""],
        0: range(30_000),
        6: range(20_000, 40_000),
        7: ["", " ", "x", "x"],
    }
    records = [
        {"step": 24 * day + 23, "name_orig": str(name)}
        for day in senders
        for name in senders[day]
    ]
    write_table(tmp_path, "wallet_txns", [*records, {"step": 1}, {"name_orig": "x"}])

    daily_rows = distinct_senders(spark, str(tmp_path)).orderBy("txn_date").collect()

    assert [row[:2] for row in daily_rows] == [
        (date(2019, 1, 1) + timedelta(day), len(names))
        for day, names in senders.items()
    ]
    for current_day, row in zip(senders, daily_rows, strict=True):
        for window_days, estimate in zip((1, 7, math.inf), row[2:], strict=True):
            exact = {
                name
                for day in senders
                if 0 <= current_day - day < window_days
                for name in senders[day]
            }
            assert estimate == pytest.approx(len(exact), rel=0.05)


def test_calibration_matches_sequential_pool_adjacent_violators(
    spark, spread_out, odd_data
):
    score_counts_sql = f"""SELECT model_version, fraud_probability, count(*), sum(fraud_label)::BIGINT
        FROM ({load_statement("score_outcomes")}) GROUP BY ALL"""
    pools = []
    for level in sorted(collect_sorted_rows(query_duckdb(odd_data, score_counts_sql))):
        pools.append([level])
        while (
            len(pools) > 1
            and pools[-2][0][0] == level[0]
            and rate(pools[-2]) > rate(pools[-1])
        ):
            pools[-2:] = [pools[-2] + pools[-1]]

    calibrated_df = calibrate_scores(spark, odd_data)

    assert_same_rows(
        calibrated_df, [(*level, rate(pool)) for pool in pools for level in pool]
    )


def rate(score_levels):
    return sum(level[3] for level in score_levels) / sum(
        level[2] for level in score_levels
    )
