"""Fixtures for the corpus operators."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.operators import hot_keys, joins

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the large-data code paths: disable broadcasts and lower the hot-key threshold."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(hot_keys, "HOT_MIN_ROWS", 10)


@pytest.fixture(scope="session")
def corpus_data(data_root, tmp_path_factory) -> str:
    """The smallest corpus tables, each with a duplicate row, an all-null row and an id-only row."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [{}, {table.column_names[0]: 10**9}], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, table[:1], edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(data_root, tmp_path_factory) -> str:
    """Empty corpus tables."""
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
