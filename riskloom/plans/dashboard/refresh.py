"""Refresh the dashboard tables from the available input data, and export them."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from riskloom.functions.numbers import total
from riskloom.jobs import job
from riskloom.operators.joins import union_all
from riskloom.plans.dashboard import panels
from riskloom.plans.lakehouse.scoring import (
    MODEL_VERSION_PROPERTY,
    build_scored_lakehouse,
)
from riskloom.schemas import PAYMENTS, SCORE_LOG
from riskloom.scratch import materialize
from riskloom.session import concurrently, create_small_df
from riskloom.sources.export import export_table
from riskloom.sources.health import (
    SOUND,
    ReadResult,
    read_input_or_empty,
    read_table_or_empty,
)
from riskloom.sources.inputs import MissingColumnsError
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.tables import Table

log = logging.getLogger(__name__)

# Maps each dashboard table to the column that is summed for its control total.
PANELS = {
    "banner": "total_volume",
    "geo_hotspots": "latitude",
    "score_histogram": "n_rows",
    "volume_by_type": "volume",
    "top_alerts": "fraud_probability",
}
INPUTS = ("payments", "scores", "alerts")

# Property set on the empty table of an unavailable panel. Its value is the reason.
UNAVAILABLE = "unavailable"


def panel_table(lake: Lakehouse, panel: str) -> Table:
    return lake.table(f"dashboard/{panel}")


def write_dashboard(
    lake: Lakehouse, payments: DataFrame, scores: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Overwrite the five dashboard tables concurrently and return the written banner.

    A panel missing a required column is written empty and marked ``UNAVAILABLE``, without
    affecting the other panels.
    """
    builders = {
        "banner": partial(panels.banner, payments, scores, alerts),
        "geo_hotspots": partial(panels.map_points, payments, alerts),
        "score_histogram": partial(panels.probability_histogram, scores),
        "volume_by_type": partial(panels.type_volumes, payments),
        "top_alerts": partial(panels.alert_list, alerts),
    }

    def write_panel(panel: str) -> None:
        try:
            df, properties = builders[panel](), {}
        except MissingColumnsError as exc:
            log.warning("The panel %s is unavailable. %s", panel, exc)
            df, properties = create_small_df(lake.spark, [], "nothing int"), {
                UNAVAILABLE: str(exc)
            }
        panel_table(lake, panel).replace(df, properties, replace_schema=True)

    concurrently(lake.spark, [partial(write_panel, panel) for panel in PANELS])
    return panel_table(lake, "banner").read()


def write_inputs(lake: Lakehouse, *inputs: DataFrame) -> None:
    """Overwrite the data and schema of the tables named in ``INPUTS``."""
    writers = [
        partial(lake.table(name).replace, df, replace_schema=True)
        for name, df in zip(INPUTS, inputs, strict=True)
    ]
    concurrently(lake.spark, writers)


def refresh_from_tables(lake: Lakehouse) -> DataFrame:
    """Refresh the dashboard from the ``INPUTS`` tables, using only their stored schemas."""
    return write_dashboard(
        lake, *(result.rows for result in _read_tables(lake, INPUTS))
    )


def refresh_from_lakehouse(lake: Lakehouse) -> DataFrame:
    """Refresh the dashboard from the pipeline's outputs, treating unusable tables as empty.

    Oversampled fraud rows from the gold layer are not real payments, so they are deduplicated.
    """
    silver, scores, alerts = _read_tables(lake, ("silver", "scores", "alerts"))
    model_version = lit(
        lake.scores.mark(MODEL_VERSION_PROPERTY) if scores.status == SOUND else None
    ).cast("int")
    deduplicated = [
        result.rows.distinct().withColumn("model_version", model_version)
        for result in (scores, alerts)
    ]
    return write_dashboard(lake, silver.rows, *map(materialize, deduplicated))


def build_panel_report(lake: Lakehouse) -> DataFrame:
    """Report each stored panel's availability, row count, columns and control total."""

    def describe_panel(panel: str) -> DataFrame:
        table = panel_table(lake, panel)
        df = table.read()
        is_available = table.mark(UNAVAILABLE) is None
        return df.agg(
            lit(panel).alias("panel"),
            lit(is_available).alias("available"),
            count("*").alias("panel_rows"),
            lit(df.columns if is_available else [])
            .cast("array<string>")
            .alias("shown"),
            total(col(PANELS[panel]) if is_available else lit(0))
            .cast("double")
            .alias("total"),
        )

    return union_all(map(describe_panel, PANELS))


def export_tables(
    lake: Lakehouse, export_dir: str, table_names: Iterable[str] = ()
) -> None:
    """Export the panels and the named lakehouse tables as plain Parquet under ``export_dir``."""
    tables = [
        *map(lake.table, table_names),
        *(panel_table(lake, panel) for panel in PANELS),
    ]
    exporters = [
        partial(export_table, table.read(), export_dir, table.location.name)
        for table in tables
    ]
    concurrently(lake.spark, exporters)


@job
def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard from the transaction history and score log, and return the banner.

    Missing or unreadable inputs are reported and treated as empty.
    """
    columns_by_table = {
        "txn_history": panels.PAYMENT_COLUMNS,
        "score_log": panels.SCORE_COLUMNS,
    }
    readers = [
        partial(read_input_or_empty, spark, data_dir, *spec)
        for spec in columns_by_table.items()
    ]
    payments, scores = (result.rows for result in concurrently(spark, readers))
    return write_dashboard(
        Lakehouse(spark, output_dir), payments, scores, panels.filter_alerts(scores)
    )


@job
def dashboard_from_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on and score the feeds, write the dashboard, and return the formatted banner."""
    lake = build_scored_lakehouse(spark, data_dir, output_dir)
    return panels.format_banner(refresh_from_lakehouse(lake))


def _read_tables(lake: Lakehouse, table_names: Iterable[str]) -> list[ReadResult]:
    """Read the payments, scores and alerts tables, validating only the columns that panels use."""
    table_specs = [
        (PAYMENTS, panels.PAYMENT_COLUMNS),
        *[(SCORE_LOG, panels.SCORE_COLUMNS)] * 2,
    ]
    readers = [
        partial(read_table_or_empty, lake.table(name), *spec)
        for name, spec in zip(table_names, table_specs, strict=True)
    ]
    return concurrently(lake.spark, readers)
