"""Rollback of deliveries that are found to be invalid after loading."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from riskloom.functions.numbers import total
from riskloom.functions.risk import is_fraud, is_legit
from riskloom.jobs import job
from riskloom.operators.joins import null_safe_join, union_all
from riskloom.plans.lakehouse.bronze import restore_landing
from riskloom.plans.lakehouse.settings import DEFAULTS, Settings
from riskloom.plans.lakehouse.stages import run_stages
from riskloom.plans.quality.delivery_checks import detect_header_drift
from riskloom.session import concurrently
from riskloom.sources.inputs import read_input
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.tables import Table
from riskloom.sources.versions import BUILT_FROM

_DAILY_KEY = ("source_tag", "txn_date")
_METRIC_COLUMNS = ("payments", "frauds", "volume", "velocity")


def withdraw(lake: Lakehouse, files: DataFrame, settings: Settings = DEFAULTS) -> None:
    """Update Bronze, Silver and Gold as if the given ``file_path`` values had never been loaded.

    The files are recorded first, so any later call completes an interrupted rollback and later
    loads cannot re-ingest them. Tables with no data from these files are left unchanged.
    """
    previously_withdrawn = [lake.withdrawn.read()] if lake.withdrawn.latest() else []
    lake.withdrawn.replace(
        union_all([files.select("file_path"), *previously_withdrawn]).distinct()
    )

    def purge(table: Table) -> None:
        loaded_files = table.read().select("file_path").distinct()
        if not loaded_files.join(
            lake.withdrawn.read(), "file_path", "left_semi"
        ).isEmpty():
            table.replace(
                lake.without_withdrawn(table.read()), table.require_latest().marks
            )

    ingestion_tables = [*lake.bronze.values(), lake.quarantine, lake.deliveries]
    concurrently(lake.spark, [partial(purge, table) for table in ingestion_tables])
    run_stages(lake, names=["silver", "gold"], settings=settings)


def compute_daily_metrics(lake: Lakehouse) -> DataFrame:
    """Aggregate Silver payments, frauds and volume, and Gold legit velocity, by source and date."""
    silver = lake.silver.read().select("source_tag", "ts", "amount", "fraud_label")
    gold = lake.gold.read().filter(is_legit()).select("source_tag", "ts", "tx_velocity")
    sums = (total(col(name)) for name in ("amount", "tx_velocity"))
    aggregates = (count("amount"), count_if(is_fraud()), *sums)
    grouped = union_all([silver, gold]).groupBy("source_tag", col("ts").cast("date"))
    return grouped.agg(*aggregates).toDF(*_DAILY_KEY, *_METRIC_COLUMNS)


@job
def retract_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries, withdraw those with missing columns, and return before/after metrics."""
    lake = Lakehouse(spark, output_dir)
    run_stages(lake, restore_landing(lake, data_dir), ["bronze", "silver", "gold"])
    baseline = lake.table("figures_before_withdrawal")
    source_version = lake.deliveries.mark(BUILT_FROM)
    if baseline.mark(BUILT_FROM) != source_version:
        baseline.replace(compute_daily_metrics(lake), {BUILT_FROM: source_version})

    drift = detect_header_drift(read_input(spark, data_dir, "landing_lines"))
    withdraw(lake, drift.filter("size(missing) > 0"))
    snapshots = {"before": baseline.read(), "after": compute_daily_metrics(lake)}
    renamed = (
        df.toDF(*_DAILY_KEY, *(f"{name}_{suffix}" for name in _METRIC_COLUMNS))
        for suffix, df in snapshots.items()
    )
    comparison = null_safe_join(*renamed, _DAILY_KEY, "full").fillna(0)
    return comparison.select(
        *_DAILY_KEY,
        *(f"{name}_{suffix}" for name in _METRIC_COLUMNS for suffix in snapshots),
    )
