"""Check that every batch job with a reference SQL query returns the same result as that query."""

import pytest

from riskloom.jobs import get_all_jobs
from riskloom.operators import hot_keys, joins, lookup
from riskloom.sql import has_statement, load_statement
from tests.support import assert_matches_sql, get_physical_plan

# Silver has generated IDs and streaming jobs are stopped mid-run, so both are tested elsewhere.
JOBS_WITH_SQL = [
    name
    for name in get_all_jobs()
    if has_statement(name) and name != "clean_silver" and not name.startswith("stream_")
]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
# A result that scans an existing RDD could not be recomputed from files after executor loss.
RDD_SCAN_OPERATOR = "ExistingRDD"


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, spread_out, odd_data, name):
    result_df = get_all_jobs()[name](spark, odd_data)

    plan = get_physical_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert RDD_SCAN_OPERATOR not in plan
    assert_matches_sql(result_df, load_statement(name), odd_data)


@pytest.mark.parametrize(
    "name",
    [
        "cell_velocity",
        "multi_horizon_velocity",
        "refresh_velocity",
        "ingest_bronze",
        "infer_csv_schemas",
        "transfer_cashout_pairs",
        "geo_hotspots",
        "recipient_velocity",
        "trace_funds",
        "account_risk_rank",
    ],
)
def test_large_data_code_paths_match_reference_sql(
    spark, spread_out, odd_data, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 150)
    monkeypatch.setattr(hot_keys, "HOT_MIN_ROWS", 5)
    monkeypatch.setattr(hot_keys, "TILE_ROWS", 2)

    assert_matches_sql(
        get_all_jobs()[name](spark, odd_data), load_statement(name), odd_data
    )
