"""Stored tables reach the same state however their changes are batched, ordered or replayed."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, rand

from riskloom.plans.lakehouse.silver import harmonise, read_feeds
from riskloom.plans.upkeep import withdrawals
from riskloom.plans.upkeep.loads import PaymentStore, compute_daily_totals
from riskloom.plans.upkeep.updates import PaymentLedger
from riskloom.plans.upkeep.velocities import VelocityStore
from riskloom.plans.upkeep.withdrawals import retract_deliveries
from riskloom.schemas import PAYMENTS
from riskloom.sources.inputs import read_input
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sql import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb,
    create_duckdb_from_deliveries,
    create_df,
    query_duckdb,
    without_generated_ids,
)


def split_with_duplicate_batch(updates_df):
    even_df, odd_df = (
        updates_df.filter(pmod("update_id", 2) == parity) for parity in (0, 1)
    )
    return [odd_df, even_df, odd_df]


def test_incremental_loads_match_batch_silver(spark, odd_data, tmp_path):
    store = PaymentStore(spark, str(tmp_path))
    store.start_from(create_df(spark, PAYMENTS, []))
    payments_df = harmonise(read_feeds(spark, odd_data))
    # A random split spreads conflicting records and identical anonymised rows across loads.
    payments_df.withColumn("load", rand(1) < 0.5).write.parquet(str(tmp_path / "loads"))
    loads_df = spark.read.parquet(str(tmp_path / "loads"))

    accepted = [
        store.add_load(
            str(load_id), loads_df.filter(col("load") == load_id).drop("load")
        )
        for load_id in (True, False, True)
    ]

    expected = query_duckdb(odd_data, load_statement("clean_silver"))
    assert accepted == [True, True, False]
    assert_same_rows(
        without_generated_ids(store.table.read()), without_generated_ids(expected)
    )
    assert (
        compute_daily_totals(store.table.read()).agg(F.sum("payments")).first()[0]
        == expected.num_rows
    )


def test_stale_update_does_not_overwrite_newer_update(spark, odd_data, tmp_path):
    for updates_df in split_with_duplicate_batch(
        read_input(spark, odd_data, "txn_updates")
    ):
        ledger = PaymentLedger(spark, str(tmp_path))
        ledger.start_from(read_input(spark, odd_data, "txn_history"))
        ledger.apply(updates_df)

    assert_matches_sql(ledger.payments(), load_statement("merge_updates"), odd_data)


def test_stored_velocities_match_full_rebuild(spark, odd_data, tmp_path):
    store = VelocityStore(spark, str(tmp_path))
    store.start_from(read_input(spark, odd_data, "txn_history"))

    for updates_df in split_with_duplicate_batch(
        read_input(spark, odd_data, "txn_updates")
    ):
        changes_df = store.apply(updates_df)

    conn = create_duckdb(odd_data)
    conn.execute(f"CREATE TABLE merged AS {load_statement('merge_updates')}")
    conn.execute("CREATE OR REPLACE VIEW txn_history AS FROM merged")
    expected = conn.sql(load_statement("cell_velocity")).select(
        "transaction_id, ts, tx_velocity"
    )
    assert_same_rows(store.velocities(), expected.to_arrow_table())
    assert changes_df.isEmpty()


def test_resumed_retraction_matches_rebuild_without_retracted_files(
    spark, training_data, tmp_path
):
    run_stages = withdrawals.run_stages

    def interrupt_before_repair(lake, landing=None, names=(), **options):
        if landing is None:
            raise KeyboardInterrupt
        run_stages(lake, landing, names, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(withdrawals, "run_stages", interrupt_before_repair)
        retract_deliveries(spark, training_data, str(tmp_path))
    report_df = retract_deliveries(spark, training_data, str(tmp_path))

    invalid_files_sql = f"SELECT file_path FROM ({load_statement('header_drift')}) WHERE len(missing) > 0"
    daily_metrics_sql = f"""SELECT source_tag, CAST(ts AS DATE), count(*), count(*) FILTER (fraud_label = 1),
        sum(amount), CAST(sum(if(fraud_label = 0, tx_velocity, 0)) AS BIGINT)
        FROM ({load_statement("featured_silver")}) GROUP BY ALL"""
    for suffix, file_filter in (
        ("before", "true"),
        ("after", f"file_path NOT IN ({invalid_files_sql})"),
    ):
        metric_cols = [name for name in report_df.columns if name.endswith(suffix)]
        actual_df = report_df.filter(f"payments_{suffix} > 0").select(
            "source_tag", "txn_date", *metric_cols
        )
        assert_same_rows(
            actual_df,
            create_duckdb_from_deliveries(training_data, file_filter)
            .sql(daily_metrics_sql)
            .to_arrow_table(),
        )
    withdrawn_df = Lakehouse(spark, str(tmp_path)).withdrawn.read()
    assert_same_rows(withdrawn_df, query_duckdb(training_data, invalid_files_sql))
    assert not report_df.filter("payments_after < payments_before").isEmpty()
