"""Audits of the lakehouse layers, using only their storage locations."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.functions.names import sql_type_name
from riskloom.session import concurrently, create_small_df
from riskloom.sources.health import SOUND, ReadResult, read_table_or_empty
from riskloom.sources.lakehouse import LAYER_SCHEMAS, Lakehouse

# Expected row counts after a run over the three full source datasets.
EXPECTED_ROWS = {"scores": 8_008_974, "alerts": 305}

PASS, FAIL = "PASS", "FAIL"

Layers = Mapping[str, StructType]


def read_layers(
    lake: Lakehouse, layers: Layers = LAYER_SCHEMAS
) -> dict[str, ReadResult]:
    """Read all layers in full, concurrently. A failure in one layer does not stop the others."""
    read_tasks = [
        partial(read_table_or_empty, lake.table(name), layers[name]) for name in layers
    ]
    return dict(zip(layers, concurrently(lake.spark, read_tasks), strict=True))


def get_overall_status(results: Mapping[str, ReadResult]) -> str:
    """Return ``PASS`` if every layer is fully readable, otherwise ``FAIL``."""
    return PASS if all(result.status == SOUND for result in results.values()) else FAIL


def audit(
    lake: Lakehouse, expected_rows: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Report each layer's status, version and row count. Count mismatches do not fail the audit."""
    results = read_layers(lake)
    overall_status = get_overall_status(results)
    report_df = create_small_df(
        lake.spark,
        [
            (
                name,
                result.status,
                result.version,
                result.row_count,
                expected_rows.get(name),
            )
            for name, result in results.items()
        ],
        "layer string, status string, table_version long, row_count long, expected_rows long",
    )
    return report_df.selectExpr(
        "*",
        "row_count = expected_rows AS count_matches",
        f"'{overall_status}' AS overall",
    )


def build_serving_report(lake: Lakehouse, layers: Layers = LAYER_SCHEMAS) -> DataFrame:
    """Report the row and column counts each layer can serve, and the reason for any read failure."""
    results = read_layers(lake, layers)
    overall_status = get_overall_status(results)
    return create_small_df(
        lake.spark,
        [
            (
                name,
                result.status,
                result.row_count or 0,
                len(result.rows.columns),
                result.message,
                overall_status,
            )
            for name, result in results.items()
        ],
        "layer string, status string, rows_served long, columns_served int, "
        "message string, overall string",
    )


def describe_layer_schemas(
    lake: Lakehouse, layers: Iterable[str] = LAYER_SCHEMAS
) -> DataFrame:
    """Return one row per layer and column, describing the schema as read from storage."""
    columns = []
    for name in layers:
        table = lake.table(name)
        partition_cols = table.require_latest().layout["partition_by"]
        columns += [
            (
                name,
                position,
                field.name,
                sql_type_name(field.dataType),
                field.name in partition_cols,
            )
            for position, field in enumerate(table.read().schema, start=1)
        ]
    return create_small_df(
        lake.spark,
        columns,
        "layer string, column_no int, column_name string, data_type string, is_partition boolean",
    )
