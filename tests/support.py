"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN
from riskloom.schemas import INPUT_TABLES
from riskloom.session import create_small_df
from riskloom.sources.feeds import FEEDS
from riskloom.sql import load_statement

START = datetime(2019, 3, 9)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``, the day before a DST transition."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def create_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_small_df(
        spark, ([r.get(name) for name in schema.names] for r in records), schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def create_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def create_duckdb_from_deliveries(
    data_dir: str, file_filter: str = "true"
) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection whose feed views read well-formed archived delivery records."""
    connection = create_duckdb(data_dir)
    loadable_sql = f"FROM ({load_statement('delivery_records')}) WHERE malformation IS NULL AND {file_filter}"
    connection.execute(f"CREATE TABLE loadable AS {loadable_sql}")
    patterns = {
        "double": NUMBER_PATTERN,
        "int": INTEGER_PATTERN,
        "bigint": INTEGER_PATTERN,
    }

    def build_cast_expr(header: str, name: str, data_type: str) -> str:
        raw_value = f"fields[list_position(headings, '{header}')]"
        matches_pattern = (
            f"regexp_matches({raw_value}, '{patterns.get(data_type, '.')}')"
        )
        return f"if({matches_pattern}, try_cast({raw_value} AS {data_type}), NULL) AS {name}"

    for feed in FEEDS:
        cast_exprs = (
            build_cast_expr(feed.heading(f.name), f.name, f.dataType.simpleString())
            for f in feed.schema
        )
        feed_sql = f"SELECT {', '.join(cast_exprs)} FROM loadable WHERE source_tag = '{feed.source_tag}'"
        connection.execute(f"CREATE OR REPLACE VIEW {feed.table} AS {feed_sql}")
    return connection


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    return create_duckdb(data_dir).sql(sql).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def without_generated_ids(payments: DataFrame | pa.Table) -> list[tuple]:
    """Mask the anonymised feed's generated IDs, since their format is unspecified."""
    return [
        ("generated" if (row[0] or "").startswith("anon-") else row[0], *row[1:])
        for row in collect_sorted_rows(payments)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as text."""
    output = StringIO()
    with redirect_stdout(output):
        df.explain()
    return output.getvalue()


def pairwise_auc(scores: Sequence[float], labels: Sequence[int | None]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair, counting ties as half."""
    scores, labels = np.asarray(scores, dtype=float), np.asarray(labels, dtype=float)
    legit = scores[labels == 0]
    win_rates = [
        (fraud > legit).mean() + (fraud == legit).mean() / 2
        for fraud in scores[labels == 1]
    ]
    return float(np.mean(win_rates))


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
