"""Tests for dashboard panels, including missing columns and missing input tables."""

from pathlib import Path
from shutil import copy

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from riskloom.plans.dashboard.panels import geo_hotspots, top_alerts
from riskloom.plans.dashboard.refresh import (
    PANELS,
    dashboard_refresh,
    export_tables,
    build_panel_report,
    panel_table,
)
from riskloom.plans.lakehouse.silver import clean_silver
from riskloom.schemas import COORDINATES, INPUT_TABLES
from riskloom.sources import health
from riskloom.sources.inputs import MissingColumnsError, read_as_found
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sql import load_statement
from tests.support import assert_matches_sql, assert_same_rows, create_duckdb


def copy_without_columns(source_dir: str, target_dir: Path, *columns: str) -> str:
    """Copy the input tables, dropping the given columns, and return the target directory."""
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        remaining_columns = [
            column for column in table.column_names if column not in columns
        ]
        pq.write_table(table.select(remaining_columns), target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.fixture
def lake(spark, odd_data, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path / "lake"))
    dashboard_refresh(spark, odd_data, lakehouse.root)
    return lakehouse


def test_panel_tables_match_reference_sql(lake, odd_data):
    for panel in PANELS.keys() - {"banner"}:
        assert_matches_sql(
            panel_table(lake, panel).read(), load_statement(panel), odd_data
        )


def test_unreadable_input_is_logged_and_treated_as_empty(
    spark, odd_data, tmp_path, caplog
):
    copy(Path(odd_data, "score_log.parquet"), tmp_path)
    (tmp_path / "txn_history.parquet").write_text("Junk, made up for the test.")

    banner = dashboard_refresh(spark, str(tmp_path)).collect()

    assert {(row.model_version, row.total_volume) for row in banner} == {
        (1, 0),
        (2, 0),
        (7, 0),
    }
    assert "txn_history.parquet counts as empty" in caplog.text


def test_non_corruption_error_preserves_previous_dashboard(
    spark, lake, odd_data, monkeypatch
):
    def read_and_fail(*args):
        return read_as_found(*args).filter(
            raise_error("Failed on purpose.").cast("boolean")
        )

    monkeypatch.setattr(health, "read_as_found", read_and_fail)

    with pytest.raises(PySparkException, match="Failed on purpose"):
        dashboard_refresh(spark, odd_data, lake.root)
    assert {panel_table(lake, panel).latest().number for panel in PANELS} == {0}


def test_geo_hotspots_falls_back_to_complete_coordinate_pair(spark, odd_data, tmp_path):
    hotspots_df = geo_hotspots(spark, copy_without_columns(odd_data, tmp_path, "lon"))

    connection = create_duckdb(odd_data)
    connection.execute("CREATE TABLE booked AS FROM txn_history")
    merchant_coords_sql = (
        "SELECT * REPLACE (merch_lat AS lat, merch_long AS lon) FROM booked"
    )
    connection.execute(f"CREATE OR REPLACE VIEW txn_history AS {merchant_coords_sql}")
    assert_same_rows(
        hotspots_df, connection.sql(load_statement("geo_hotspots")).to_arrow_table()
    )
    assert not hotspots_df.isEmpty()


def test_geo_hotspots_logs_missing_coordinates(spark, odd_data, tmp_path, caplog):
    assert geo_hotspots(
        spark, copy_without_columns(odd_data, tmp_path, *COORDINATES)
    ).isEmpty()
    assert "no coordinate columns" in caplog.text


def test_top_alerts_omits_missing_columns(spark, odd_data, tmp_path):
    alerts_df = top_alerts(
        spark, copy_without_columns(odd_data, tmp_path, "amount", "transaction_type")
    )

    expected_sql = f"SELECT * EXCLUDE (amount, transaction_type) FROM ({load_statement('top_alerts')})"
    assert_matches_sql(alerts_df, expected_sql, odd_data)


def test_refresh_clears_unavailable_panels(spark, lake, odd_data, tmp_path, caplog):
    dashboard_refresh(
        spark,
        copy_without_columns(odd_data, tmp_path, "amount", *COORDINATES),
        lake.root,
    )

    report = {row.panel: row for row in build_panel_report(lake).collect()}
    for panel in ("geo_hotspots", "volume_by_type"):
        assert report[panel][1:] == (False, 0, [], 0)
        assert f"{panel} is unavailable" in caplog.text
    assert (report["banner"].panel_rows, report["banner"].total) == (3, 0)
    assert report["top_alerts"].available and "amount" not in report["top_alerts"].shown


def test_export_contains_only_latest_refresh(spark, lake, training_data, tmp_path):
    export_tables(lake, str(tmp_path / "export"))
    dashboard_refresh(spark, training_data, lake.root)

    export_tables(lake, str(tmp_path / "export"))

    for panel in PANELS:
        files = list((tmp_path / "export" / panel).rglob("*.parquet"))
        assert_same_rows(pq.read_table(files), panel_table(lake, panel).read())


def test_non_dashboard_job_raises_on_missing_column(spark, odd_data, tmp_path):
    with pytest.raises(MissingColumnsError, match="card_txns lacks the columns amt"):
        clean_silver(spark, copy_without_columns(odd_data, tmp_path, "amt"))
