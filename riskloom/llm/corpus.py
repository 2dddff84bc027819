"""Read corpus tables and join per-document results back to their source rows.

Operators work on narrow rows that identify a document by ``DOC_KEY``: hashes of its ID and text.
The key is never null and distinguishes different texts with the same or a null ID. Only duplicate
rows share a key, so a result for one of them applies to all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from riskloom.operators.joins import is_broadcastable
from riskloom.scratch import materialize
from riskloom.sources.inputs import input_location

DOC_KEY = ("id_hash", "text_hash")
DOC_KEY_SCHEMA = "id_hash bigint, text_hash bigint"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(input_location(spark, data_dir, table_name).path)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def doc_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the document key, ``extra_columns`` and ``text`` as binary (empty if null)."""
    return docs.select(
        *doc_key(), *extra_columns, text_or_empty().cast("binary").alias("text")
    )


def unique_column_name(existing_columns: Sequence[str], candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it matches no existing column, ignoring case."""
    lowercase_names = {name.lower() for name in existing_columns}
    while candidate.lower() in lowercase_names:
        candidate = f"_{candidate}"
    return candidate


def left_join_on_doc_key(
    docs: DataFrame, results: DataFrame, struct_name: str
) -> DataFrame:
    """Add a struct column holding the one ``results`` row with the document's key, or null."""
    return _join_on_doc_key(docs, results, struct_name, "left")


def anti_join_on_doc_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return documents whose key is not in ``excluded_keys``, with their columns unchanged."""
    return _join_on_doc_key(
        docs, excluded_keys.select(*DOC_KEY).distinct(), "unwanted", "left_anti"
    )


def semi_join_on_doc_key(docs: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return documents whose key is in ``included_keys``, with their columns unchanged."""
    return _join_on_doc_key(
        docs, included_keys.select(*DOC_KEY).distinct(), "wanted", "left_semi"
    )


def _join_on_doc_key(
    docs: DataFrame, results: DataFrame, struct_name: str, how: str
) -> DataFrame:
    """Join ``results`` to ``docs`` on the document key.

    Small results are broadcast to avoid shuffling the texts. Otherwise, a shuffle hash join
    shuffles the texts once without sorting them.
    """
    struct_name = unique_column_name(docs.columns, struct_name)
    materialized = materialize(results)
    strategy = "broadcast" if is_broadcastable(materialized) else "shuffle_hash"
    id_hash, text_hash = doc_key()
    join_condition = (id_hash == col(struct_name)["id_hash"]) & (
        text_hash == col(struct_name)["text_hash"]
    )
    return docs.join(
        materialized.select(struct("*").alias(struct_name)).hint(strategy),
        join_condition,
        how,
    )
