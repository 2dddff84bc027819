"""Command-line interface to run pipeline stages, maintain a lakehouse or run a single job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import get_all_jobs, get_job_summary, writes_tables
from riskloom.models.metrics import format_metric_report
from riskloom.plans.dashboard.panels import format_banner
from riskloom.plans.dashboard.refresh import (
    UNAVAILABLE,
    export_tables,
    panel_table,
    refresh_from_lakehouse,
)
from riskloom.plans.lakehouse.audit import (
    EXPECTED_ROWS,
    PASS,
    audit,
    describe_layer_schemas,
)
from riskloom.plans.lakehouse.inference import write_typed_bronze
from riskloom.plans.lakehouse.settings import Settings
from riskloom.plans.lakehouse.stages import STAGE_NAMES, run_stages
from riskloom.plans.upkeep.loads import PaymentStore
from riskloom.plans.upkeep.updates import PaymentLedger
from riskloom.plans.upkeep.velocities import VelocityStore
from riskloom.plans.upkeep.withdrawals import withdraw
from riskloom.session import build_session, create_small_df
from riskloom.sources.deliveries import BATCH_BYTES, LandingZone
from riskloom.sources.lakehouse import LAYER_SCHEMAS, Lakehouse
from riskloom.sources.versions import find_versioned_folders
from riskloom.streaming.ingest import BronzeStream

_MAX_DISPLAY_ROWS = 200
_PANEL_SORT_COLUMNS = {
    "score_histogram": "tenth",
    "volume_by_type": "place",
    "top_alerts": "place",
}
_STORES = {
    "payments": PaymentStore,
    "books": PaymentLedger,
    "velocities": VelocityStore,
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if an audit failed, otherwise 0."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, function in get_all_jobs().items():
            print(f"{name:26} {get_job_summary(function)}")
        return 0
    try:
        _validate_options(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    return options.action(spark or build_session(), options) or 0


def _validate_options(options: Options) -> None:
    """Reject invalid options before starting a Spark session."""
    if (
        options.command == "job"
        and options.output
        and not writes_tables(get_all_jobs()[options.name])
    ):
        raise ValueError(
            f"{options.name} writes no tables; use --save to keep its result."
        )
    if options.command in ("run", "withdraw"):
        _build_settings(options)
    if options.command == "run" and "bronze" in options.stages and not options.landing:
        raise ValueError("The bronze stage needs --landing.")


def _build_settings(options: Options) -> Settings:
    return Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )


def _run(spark: SparkSession, options: Options) -> int:
    """Run pending stages from CSV ingestion to alerts, then show the metrics and audit report."""
    landing = LandingZone(spark, options.landing) if options.landing else None
    lake = Lakehouse(spark, options.lakehouse)
    run_stages(lake, landing, options.stages, options.force, _build_settings(options))
    if "model" in options.stages:
        print(format_metric_report(lake.metrics.read()))
    return _audit(spark, options) if STAGE_NAMES[-1] in options.stages else 0


def _watch(spark: SparkSession, options: Options) -> None:
    """Append CSV files to Bronze as they arrive."""
    landing = LandingZone(spark, options.landing)
    ingestion = BronzeStream(Lakehouse(spark, options.lakehouse), landing)
    ingestion.start(
        landing.line_stream(options.batch_bytes), options.every
    ).awaitTermination()
    _show(ingestion.result())


def _infer(spark: SparkSession, options: Options) -> None:
    """Load CSV files into Bronze using schema inference."""
    _show(
        write_typed_bronze(
            Lakehouse(spark, options.lakehouse), LandingZone(spark, options.landing)
        )
    )


def _withdraw(spark: SparkSession, options: Options) -> None:
    """Permanently remove ingested deliveries from Bronze, Silver and Gold."""
    files_df = create_small_df(
        spark, [(file,) for file in options.files], "file_path string"
    )
    withdraw(Lakehouse(spark, options.lakehouse), files_df, _build_settings(options))


def _fold(spark: SparkSession, options: Options) -> None:
    """Compact a table by merging its appended changes to speed up reads."""
    _STORES[options.kind](spark, options.table).table.fold()


def _audit(spark: SparkSession, options: Options) -> int:
    """Check that each of the seven layers is fully readable and report its row count."""
    report = audit(
        Lakehouse(spark, options.lakehouse), EXPECTED_ROWS | dict(options.expect)
    )
    _show(report)
    return 0 if report.first().overall == PASS else 1


def _schemas(spark: SparkSession, options: Options) -> None:
    """Show the schema of each layer that has been written."""
    lake = Lakehouse(spark, options.lakehouse)
    _show(
        describe_layer_schemas(
            lake, [name for name in LAYER_SCHEMAS if lake.table(name).latest()]
        )
    )


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Refresh the dashboard tables from Silver and the scores; show every panel except the map."""
    lake = Lakehouse(spark, options.lakehouse)
    _show(format_banner(refresh_from_lakehouse(lake)))
    for panel, sort_col in _PANEL_SORT_COLUMNS.items():
        table = panel_table(lake, panel)
        if not table.mark(UNAVAILABLE):
            _show(table.read().orderBy(sort_col))
    if options.export:
        export_tables(lake, options.export)


def _leftovers(spark: SparkSession, options: Options) -> None:
    """List directories no longer referenced by recent versions, without deleting them."""
    for versioned_folder in find_versioned_folders(spark, options.lakehouse):
        for folder in versioned_folder.leftovers():
            print(folder.path)


def _job(spark: SparkSession, options: Options) -> None:
    """Run a single job on a directory of input tables."""
    output_args = [options.output] if options.output else []
    result = get_all_jobs()[options.name](spark, options.data, *output_args)
    if options.save:
        result.write.parquet(options.save)
    else:
        _show(result)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _parse_expected_count(text: str) -> tuple[str, int]:
    layer, _, row_count = text.partition("=")
    return layer, int(row_count)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, needs_lakehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if needs_lakehouse:
            subparser.add_argument(
                "--lakehouse", required=True, help="the folder of the stored tables"
            )
        return subparser

    run_parser = add_command("run", _run)
    audit_parser = add_command("audit", _audit)
    run_parser.add_argument("--landing", help="the folder of the CSV deliveries")
    run_parser.add_argument(
        "--stages", nargs="+", choices=STAGE_NAMES, default=STAGE_NAMES
    )
    run_parser.add_argument(
        "--force", action="store_true", help="also repeat finished stages"
    )
    withdraw_parser = add_command("withdraw", _withdraw)
    withdraw_parser.add_argument(
        "files", nargs="+", metavar="FILE", help="a path below the landing folder"
    )
    for command_parser, field in product(
        (run_parser, withdraw_parser), fields(Settings)
    ):
        flag = f"--{field.name.replace('_', '-')}"
        help_text = field.metadata["help"]
        command_parser.add_argument(
            flag,
            type=field.type,
            default=field.default,
            help=f"{help_text} (default: %(default)s)",
        )
    for command_parser in (run_parser, audit_parser):
        command_parser.add_argument(
            "--expect",
            nargs="+",
            type=_parse_expected_count,
            default=[],
            metavar="LAYER=ROWS",
        )

    watch_parser = add_command("watch", _watch)
    for command_parser in (watch_parser, add_command("infer", _infer)):
        command_parser.add_argument(
            "--landing", required=True, help="the folder of the CSV deliveries"
        )
    watch_parser.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )
    watch_parser.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)

    add_command("schemas", _schemas)
    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument(
        "--export", help="a folder for the panels as plain Parquet"
    )
    add_command("leftovers", _leftovers)

    fold_parser = add_command("fold", _fold, needs_lakehouse=False)
    fold_parser.add_argument("kind", choices=_STORES)
    fold_parser.add_argument("--table", required=True, help="the table's folder")

    subparsers.add_parser("jobs", help="List the jobs.")
    job_parser = add_command("job", _job, needs_lakehouse=False)
    job_parser.add_argument("name", choices=get_all_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    job_parser.add_argument(
        "--output", help="where the job keeps the tables that it writes"
    )
    job_parser.add_argument(
        "--save", help="a new folder for the whole result, in place of a preview"
    )
    return parser
