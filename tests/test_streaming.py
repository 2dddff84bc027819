"""Streams that are interrupted and restarted with new input match a batch run over all rows."""

from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.functions.risk import is_alert
from riskloom.jobs import get_all_jobs
from riskloom.models.fitting import score
from riskloom.operators import hot_keys
from riskloom.plans.lakehouse.gold import with_features
from riskloom.plans.lakehouse.silver import clean, harmonise, read_feeds
from riskloom.schemas import INPUT_TABLES, SCORES
from riskloom.sources.changes import ChangeTable
from riskloom.sources.feeds import CARD
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.tables import Table
from riskloom.sql import has_statement, load_statement
from riskloom.streaming.replay import replay_input
from riskloom.streaming.scoring import ScoringStream
from riskloom.streaming.velocity import VelocityStream, stream_velocity
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    without_generated_ids,
)

STREAM_JOBS_WITH_SQL = [
    name
    for name in get_all_jobs()
    if name.startswith("stream_") and has_statement(name)
]
INTERRUPTED_BATCH = 1


def write_input_splits(
    source_dir: str, target_dir: Path, split_ids: range, num_splits: int
) -> str:
    """Split each input table round-robin into `num_splits` parts and write those in `split_ids`."""
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for split_id in split_ids:
            pq.write_table(
                table[split_id::num_splits],
                table_dir / f"part [{split_id}] 100%.parquet",
            )
    return str(target_dir)


@pytest.fixture
def run_with_stops(spark, odd_data, tmp_path, monkeypatch):
    """Run a job on half of its input until it fails, then add the rest and retry to completion.

    One failure is injected per table, right after the second micro-batch is appended to it.
    The hot key threshold is lowered so that a few rows trigger skew handling.
    """
    monkeypatch.setattr(hot_keys, "HOT_MIN_ROWS", 5)
    append_rows = Table.append
    append_changes = ChangeTable.append
    failed_paths = set()

    def fail_once(location):
        if location.path not in failed_paths:
            failed_paths.add(location.path)
            raise RuntimeError("Stopped on purpose.")

    def append_rows_then_fail(table, rows, marks):
        append_rows(table, rows, marks)
        if INTERRUPTED_BATCH in marks.values():
            fail_once(table.location)

    def append_changes_then_fail(table, rows, load):
        append_changes(table, rows, load)
        if load.endswith(f".{INTERRUPTED_BATCH}"):
            fail_once(table.storage.location)

    monkeypatch.setattr(Table, "append", append_rows_then_fail)
    monkeypatch.setattr(ChangeTable, "append", append_changes_then_fail)

    def run(name):
        def start_job(split_ids):
            data_dir = write_input_splits(odd_data, tmp_path / "input", split_ids, 2)
            return get_all_jobs()[name](spark, data_dir, str(tmp_path))

        with pytest.raises(StreamingQueryException, match="Stopped on purpose"):
            start_job(range(1))
        for _ in range(4):
            with suppress(StreamingQueryException):
                return start_job(range(1, 2))
        return start_job(range(0))

    return run


@pytest.mark.parametrize("name", STREAM_JOBS_WITH_SQL)
def test_stream_matches_reference_sql(run_with_stops, odd_data, name):
    assert_matches_sql(run_with_stops(name), load_statement(name), odd_data)


def test_streamed_silver_matches_batch_silver(run_with_stops, odd_data):
    silver_df = run_with_stops("stream_clean_silver")

    expected = query_duckdb(odd_data, load_statement("clean_silver"))
    assert_same_rows(without_generated_ids(silver_df), without_generated_ids(expected))


def test_streamed_scores_match_batch_scores(spark, run_with_stops, odd_data, tmp_path):
    streamed_df = run_with_stops("stream_score_alerts")

    lake = Lakehouse(spark, str(tmp_path))
    model = lake.model.load()
    card_features_df = with_features(
        clean(harmonise(read_feeds(spark, odd_data, CARD)))
    )
    batch_df = score(model, card_features_df).withColumn("is_alert", is_alert())
    alerts_df = (
        ScoringStream(spark, model, lake.root).alerts.read().select(*SCORES.names)
    )
    assert_same_rows(streamed_df, batch_df.select(*streamed_df.columns))
    assert_same_rows(alerts_df, batch_df.filter("is_alert").select(*SCORES.names))
    assert not alerts_df.isEmpty()
    assert lake.model.latest().number == 0


@pytest.mark.parametrize("first_files", [2, 5])
def test_completed_stream_processes_new_file_on_restart(
    spark, odd_data, tmp_path, first_files
):
    for split_ids in (
        range(first_files),
        range(first_files, first_files + 1),
        range(0),
    ):
        data_dir = write_input_splits(
            odd_data, tmp_path / "input", split_ids, first_files + 1
        )
        counts_df = stream_velocity(spark, data_dir, str(tmp_path))

    assert_matches_sql(counts_df, load_statement("stream_velocity"), odd_data)


def test_batches_are_bounded_by_bytes(spark, odd_data, tmp_path):
    stream = VelocityStream(spark, str(tmp_path))
    data_dir = write_input_splits(odd_data, tmp_path / "input", range(7), 7)

    stream.catch_up(replay_input(stream, data_dir, "txn_history", batch_bytes=100))

    assert stream.counts.load_count() == 7
