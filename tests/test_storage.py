"""Tests for table storage: atomic writes, append-only changes and corruption detection."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from riskloom.plans.lakehouse.audit import (
    audit,
    build_serving_report,
    describe_layer_schemas,
)
from riskloom.plans.lakehouse.silver import survivors
from riskloom.plans.upkeep.reshaping import reshape
from riskloom.schemas import PAYMENTS
from riskloom.scratch import (
    release_materialized,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from riskloom.session import concurrently, create_small_df
from riskloom.sources.changes import ChangeTable
from riskloom.sources.health import DAMAGED, MISSING, SOUND, read_table_or_empty
from riskloom.sources.lakehouse import LAYER_SCHEMAS, Lakehouse
from riskloom.sources.tables import SchemaMismatchError, Table
from riskloom.sources.versions import VersionedFolder, find_versioned_folders
from tests.support import assert_same_rows, at, create_df, collect_sorted_rows

SECONDS_PER_DAY = 86_400


def payments(spark, *rows):
    """Create a payments DataFrame from (transaction_id, seconds, amount) tuples."""
    records = [
        {"transaction_id": txn_id, "ts": at(s), "amount": amount}
        for txn_id, s, amount in rows
    ]
    return create_df(spark, PAYMENTS, records)


def read_amounts(table):
    return dict(collect_sorted_rows(table.read().select("transaction_id", "amount")))


def list_data_files(table) -> list[Path]:
    return sorted(Path(urlparse(uri).path) for uri in table.read().inputFiles())


@pytest.fixture
def table(spark, tmp_path):
    sample_table = Table(spark, str(tmp_path / "table"))
    sample_table.replace(spark.range(0, 1000, 1, 2))
    return sample_table


@pytest.fixture
def by_day(spark, tmp_path):
    change_table = ChangeTable(spark, str(tmp_path / "by_day"), PAYMENTS, survivors)
    change_table.start_from(
        lambda: payments(
            spark, ("a", 0, 1.0), ("b", SECONDS_PER_DAY, 2.0), (None, None, 3.0)
        )
    )
    return change_table


def test_replace_overwrites_without_affecting_existing_readers(spark, table):
    snapshot_df = table.read()

    table.replace(spark.range(3))

    assert (table.read().count(), snapshot_df.count(), table.latest().number) == (
        3,
        1000,
        1,
    )


def test_failed_write_preserves_previous_version(spark, table):
    failing_df = spark.range(0, 10, 1, 2).filter(assert_true(col("id") < 9).isNull())

    with pytest.raises(PySparkException):
        table.replace(failing_df)

    assert table.read().count() == 1000


@pytest.mark.parametrize("publishes_before_stop", [0, 1])
def test_base_and_derived_tables_stay_consistent_after_interrupted_write(
    spark, publishes_before_stop
):
    lake = Lakehouse(spark)
    original_publish = Table._publish

    def write_tables(num_rows):
        lake.scores.replace_along_with(
            spark.range(num_rows), lake.alerts, lambda df: df.filter("id > 0")
        )

    def get_row_counts():
        return lake.scores.read().count(), lake.alerts.read().count()

    def publish_or_interrupt(table, version):
        if next(publish_counter) == publishes_before_stop:
            raise KeyboardInterrupt
        original_publish(table, version)

    write_tables(2)
    for _ in range(2):
        publish_counter = count()
        with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Table, "_publish", publish_or_interrupt)
            write_tables(5)
        assert get_row_counts() == (2, 1)
    assert not {folder.name for folder in lake.alerts.leftovers()} & {
        *lake.alerts.latest().folders
    }
    write_tables(9)
    assert get_row_counts() == (9, 8)


def test_table_reads_versions_published_by_another_writer(spark, table):
    for num_rows in (1, 2):
        Table(spark, table.location.path).replace(spark.range(num_rows))

    assert (table.latest().number, table.read().count()) == (2, 2)


def test_schema_change_requires_explicit_migration(spark, table):
    with pytest.raises(SchemaMismatchError):
        table.replace(spark.range(3).toDF("other"))

    reshape(table, lambda df: df.select(col("id").cast("string").alias("name")))

    assert (table.read().dtypes, table.read().count()) == ([("name", "string")], 1000)


def test_gold_schema_migration_preserves_scores_and_alerts(spark):
    lake = Lakehouse(spark)
    for layer_table in (lake.gold, lake.scores, lake.alerts):
        layer_table.replace(spark.range(2))

    reshape(lake.gold, lambda df: df.toDF("other"))

    assert (
        collect_sorted_rows(lake.scores.read())
        == collect_sorted_rows(lake.alerts.read())
        == [(0,), (1,)]
    )


def test_partition_values_keep_their_type(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path), partition_by=["tag"])

    partitioned_table.replace(create_small_df(spark, [("007", 1)], "tag string, n int"))
    partitioned_table.append(create_small_df(spark, [("8", 2)], "tag string, n int"))

    assert collect_sorted_rows(partitioned_table.read()) == [("007", 1), ("8", 2)]


def test_stale_folders_are_listed_but_not_deleted(spark, table, tmp_path):
    original_dir = list_data_files(table)[0].parent
    table.replace(spark.range(1))
    assert table.leftovers() == []

    table.replace(spark.range(2))

    (versioned_folder,) = find_versioned_folders(spark, str(tmp_path))
    assert [folder.name for folder in versioned_folder.leftovers()] == [
        original_dir.name
    ]
    assert original_dir.exists()


def test_versioned_folder_is_built_once_per_input_state(spark, tmp_path):
    versioned_folder = VersionedFolder(spark, str(tmp_path))
    built_names = []

    def build_folder(folder):
        folder.make_folder()
        built_names.append(folder.name)

    names = [
        versioned_folder.built_from(state, build_folder).name
        for state in ("old", "old", "new")
    ]

    assert names == [built_names[0], built_names[0], built_names[1]]


def test_upsert_across_all_days_writes_only_changed_rows(spark, tmp_path):
    def count_rows_per_file():
        return {
            file: pq.read_metadata(file).num_rows
            for file in tmp_path.rglob("*.parquet")
        }

    change_table = ChangeTable(spark, str(tmp_path), PAYMENTS, survivors)
    initial_rows = [(f"p{n}", n * SECONDS_PER_DAY / 100, 1.0) for n in range(1000)]
    change_table.start_from(lambda: payments(spark, *initial_rows))
    counts_before = count_rows_per_file()

    change_table.append(
        payments(
            spark, *((txn_id, second, 2.0) for txn_id, second, _ in initial_rows[::100])
        )
    )

    assert counts_before.items() <= count_rows_per_file().items()
    assert sum(count_rows_per_file().values()) == 1010
    assert collect_sorted_rows(change_table.read().groupBy("amount").count()) == [
        (2.0, 10),
        (1.0, 990),
    ]


def test_compaction_preserves_rows_and_batch_ids(spark, by_day):
    by_day.append(
        payments(spark, ("a", 0, 5.0), ("c", 60, 6.0), (None, None, 0.0)), "week 1/2"
    )

    by_day.fold()
    by_day.append(payments(spark, ("d", 0, 1.0)), "week 1/2")

    assert read_amounts(by_day) == {"a": 5.0, "b": 2.0, "c": 6.0, None: 3.0}
    assert sum(pq.read_metadata(file).num_rows for file in list_data_files(by_day)) == 4


def test_failed_batch_is_not_committed_and_can_be_retried(spark, by_day):
    batch_df = payments(spark, ("c", 0, 1.0), ("d", SECONDS_PER_DAY, 2.0))

    with pytest.raises(PySparkException):
        by_day.append(batch_df.filter(assert_true(col("amount") < 2).isNull()), "load")

    assert (by_day.has("load"), by_day.read().count()) == (False, 3)


@pytest.mark.parametrize(("reach", "found"), [(9, {"a", None}), (10, {"a", "b", None})])
def test_read_prunes_days_outside_time_window(spark, by_day, reach, found):
    batch_df = payments(spark, ("x", SECONDS_PER_DAY - 10, 0.0), ("y", None, 0.0))

    nearby_df = by_day.read(by_day.days_near(batch_df, reach))

    assert {row.transaction_id for row in nearby_df.collect()} == found


# These cases deliberately corrupt table files; the junk bytes are synthetic test data.
FILE_CORRUPTIONS = {
    "junk of the same size": lambda file: file.write_bytes(b"x" * file.stat().st_size),
    "cut short": lambda file: file.write_bytes(file.read_bytes()[:-9]),
    "lost": Path.unlink,
    "bad version": lambda file: next(
        file.parents[1].glob("_versions/*.json")
    ).write_text("{"),
    "no version": lambda file: next(file.parents[1].glob("_versions/*.json")).unlink(),
}


@pytest.mark.parametrize("damage", FILE_CORRUPTIONS)
def test_corrupt_table_returns_empty_instead_of_partial_data(table, damage):
    schema = table.read().schema
    FILE_CORRUPTIONS[damage](list_data_files(table)[0])

    result = read_table_or_empty(table, schema)

    assert (result.status, result.rows.count(), result.rows.columns) == (
        DAMAGED,
        0,
        ["id"],
    )
    assert result.message


def test_audit_distinguishes_empty_missing_and_corrupt_tables(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    for name in ("bronze_card", "silver", "alerts"):
        lake.table(name).replace(create_small_df(spark, [], LAYER_SCHEMAS[name]))
    lake.scores.replace(spark.range(5))
    lake.gold.replace(spark.range(5))
    FILE_CORRUPTIONS["lost"](list_data_files(lake.gold)[-1])

    audit_by_layer = {
        row.layer: row for row in audit(lake, {"scores": 5, "alerts": 1}).collect()
    }
    serving_report_df = build_serving_report(
        lake, {name: LAYER_SCHEMAS[name] for name in ("gold", "alerts")}
    )

    assert [
        audit_by_layer[name].status for name in ("alerts", "bronze_anon", "gold")
    ] == [
        SOUND,
        MISSING,
        DAMAGED,
    ]
    assert [
        audit_by_layer[name].count_matches for name in ("scores", "alerts", "silver")
    ] == [
        True,
        False,
        None,
    ]
    assert {row.overall for row in audit_by_layer.values()} == {"FAIL"}
    assert_same_rows(
        serving_report_df.select(
            "layer", "rows_served", "columns_served", col("message").isNull()
        ),
        [("gold", 0, 16, False), ("alerts", 0, 7, True)],
    )


def test_schema_is_read_from_storage_for_empty_table(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    silver_table = Table(spark, lake.silver.location.path, partition_by=["tag"])
    silver_table.replace(
        create_small_df(spark, [], "n long, seen timestamp_ntz, tag string")
    )

    assert collect_sorted_rows(describe_layer_schemas(lake, ["silver"])) == [
        ("silver", 1, "n", "bigint", False),
        ("silver", 2, "seen", "timestamp", False),
        ("silver", 3, "tag", "string", True),
    ]


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        materialized_df = materialize(spark.range(3))
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert materialized_df.count() == 3

    assert not file.exists()


def test_scratch_scope_releases_only_data_materialized_by_its_threads(spark):
    outer_df = materialize(spark.range(2))

    with scratch_scope():
        (inner_df,) = concurrently(spark, [lambda: materialize(spark.range(3))])
        file = Path(urlparse(inner_df.inputFiles()[0]).path)

    assert not file.exists()
    assert outer_df.count() == 2


def test_retained_data_outlives_scratch_scope_until_released(spark):
    with scratch_scope() as retain:
        retained_df = retain(materialize(spark.range(3)))
    file = Path(urlparse(retained_df.inputFiles()[0]).path)
    assert retained_df.count() == 3

    release_materialized(retained_df)

    assert not file.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
