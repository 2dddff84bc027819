"""End-to-end tests for the pipeline and its CLI, including resuming an interrupted run."""

import re
from pathlib import Path

import pytest

from riskloom.cli import main
from riskloom.jobs import get_all_jobs
from riskloom.plans.lakehouse import stages
from riskloom.plans.lakehouse.settings import Settings
from riskloom.plans.lakehouse.stages import run_all_stages, run_stages
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sql import load_statement
from tests.support import (
    create_duckdb_from_deliveries,
    collect_sorted_rows,
    query_duckdb,
)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return Lakehouse(spark, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture(scope="module")
def report(spark, training_data, lake):
    """Return the report of a run that was interrupted before training and then resumed."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages, "write_model", raise_interrupt)
        run_all_stages(spark, training_data, lake.root)
    return run_all_stages(spark, training_data, lake.root).collect()


def test_restart_skips_completed_stages(lake, report):
    outputs = [*lake.bronze.values(), lake.silver, lake.gold, lake.model, lake.scores]

    assert [output.latest().number for output in outputs] == [0] * len(outputs)


def test_row_counts_reconcile_from_bronze_to_alerts(training_data, lake, report):
    bronze_sql = f"SELECT source_tag, sum(rows_loaded) FROM ({load_statement('ingest_bronze')}) GROUP BY 1"
    silver_sql = f"""SELECT source_tag, count(*), count_if(fraud_label = 1), count_if(fraud_label = 0)
        FROM ({load_statement("clean_silver")}) GROUP BY 1"""
    scorable_counts = dict(
        collect_sorted_rows(
            lake.gold.read().filter("ts IS NOT NULL").groupBy("source_tag").count()
        )
    )

    assert {row[:2] for row in report} == set(
        collect_sorted_rows(query_duckdb(training_data, bronze_sql))
    )
    expected = create_duckdb_from_deliveries(training_data).sql(silver_sql).fetchall()
    assert {(row.source_tag, *row[2:5]) for row in report} == set(expected)
    for row in report:
        expected_oversampled = 5 * row.silver_frauds
        assert (
            abs(row.gold_fraud_rows - expected_oversampled)
            <= 5 * expected_oversampled**0.5
        )
        assert scorable_counts[row.source_tag] == row.scored_rows >= row.alert_rows
        assert row.overall == "PASS"


def test_rebuilding_a_stage_invalidates_only_downstream_stages(lake, report):
    assert run_stages(lake, names=["silver", "gold"]) == []
    assert run_stages(lake, names=["silver"], force=True) == ["silver"]
    assert run_stages(lake, names=["gold", "silver"]) == ["gold"]


def test_changed_setting_reruns_its_stage_and_downstream_stages(
    spark, lake, report, capsys
):
    stage_names = ["silver", "gold", "model", "scores"]
    run_stages(lake, names=stage_names[:2])

    assert (
        run_stages(lake, names=stage_names, settings=Settings(trees=3, depth=4))
        == stage_names[2:]
    )
    model_version = lake.model.latest()
    overrides = ["--trees", "3", "--depth", "4", "--alert-threshold", "0.5"]
    main(["run", "--lakehouse", lake.root, *overrides, "--stages", *stage_names], spark)

    assert re.search(r"weighted_f1 +[01]\.\d{4}\n", capsys.readouterr().out)
    assert lake.model.latest() == model_version
    assert lake.model.load().stages[-1].getNumTrees == 3
    assert (
        lake.alerts.read().count()
        == lake.scores.read().filter("prediction = 1").count()
        > 0
    )


def test_cli_prints_dashboard_and_schemas(spark, lake, report, tmp_path, capsys):
    main(["dashboard", "--lakehouse", lake.root, "--export", str(tmp_path)], spark)
    assert "Prob 0." in capsys.readouterr().out
    banner = spark.read.parquet(str(tmp_path / "banner")).first()
    assert banner.alert_rows == lake.alerts.read().distinct().count()
    main(["schemas", "--lakehouse", lake.root], spark)
    assert "tx_velocity" in capsys.readouterr().out
    assert main(["schemas", "--lakehouse", str(tmp_path)], spark) == 0


def test_cli_audit_sets_exit_code(spark, lake, report, tmp_path, capsys):
    assert main(["audit", "--lakehouse", lake.root, "--expect", "gold=1"], spark) == 0
    assert "PASS" in capsys.readouterr().out
    assert main(["audit", "--lakehouse", str(tmp_path)], spark) == 1


def test_cli_runs_individual_stages(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    lake_root = str(tmp_path / "lake")
    landing_dir.mkdir()
    (landing_dir / "creditcard.csv").write_text("Time,Amount,Class\n1,2,0\n1,2,0\n")

    main(["watch", "--landing", str(landing_dir), "--lakehouse", lake_root], spark)
    main(
        [
            "run",
            "--lakehouse",
            lake_root,
            "--outlier-amount",
            "1.5",
            "--stages",
            "silver",
        ],
        spark,
    )

    assert collect_sorted_rows(
        Lakehouse(spark, lake_root).silver.read().select("is_outlier")
    ) == [(1,), (1,)]
    main(["withdraw", "--lakehouse", lake_root, "creditcard.csv"], spark)
    assert Lakehouse(spark, lake_root).gold.read().isEmpty()


def test_cli_saves_job_result(spark, odd_data, tmp_path):
    output_path = str(tmp_path / "histogram")

    main(["job", "score_histogram", "--data", odd_data, "--save", output_path], spark)

    expected = query_duckdb(odd_data, load_statement("score_histogram"))
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "--lakehouse", "x"],
        ["run", "--lakehouse", "x", "--landing", "y", "--sample-share", "15"],
        ["job", "roc_auc", "--data", "x", "--output", "y"],
        ["job", "x"],
    ],
)
def test_cli_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])

    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert listed_jobs == list(get_all_jobs())
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []
