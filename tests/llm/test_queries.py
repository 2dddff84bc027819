"""Tests that run each query on full tables and check it against its reference definition."""

import base64
import hashlib
import inspect
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.sql import load_statement
from tests.llm import brute_force
from tests.llm.support import to_multiset

ALL_QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


def rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_matches_statement(result_df, statement_name, data_dir, table_name):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    expected = connection.sql(load_statement(statement_name))
    assert to_multiset(result_df.select(*expected.columns)) == to_multiset(
        expected.fetchall()
    )


def test_simhash_groups(spark, corpus_data):
    expected = brute_force.near_duplicates(
        rows(corpus_data, "documents", "doc_id", "text")
    )

    assert to_multiset(queries.simhash_groups(spark, corpus_data)) == to_multiset(
        (doc_id, f"{simhash:016x}", component)
        for doc_id, simhash, component in expected
    )


def test_embedding_neighbours_have_full_recall(spark, corpus_data):
    vectors = rows(corpus_data, "embeddings", "vec_id", "embedding")
    query_vectors = [row for row in vectors if row[0] is not None and row[0] % 20 == 0]

    result_df = queries.embedding_neighbours(spark, corpus_data)

    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert to_multiset(result_df) == to_multiset(
        brute_force.neighbours(query_vectors, vectors, 20)
    )


def test_benchmark_contamination(spark, corpus_data):
    ids, texts = zip(*rows(corpus_data, "documents", "doc_id", "text"), strict=True)
    hits = brute_force.benchmark_hits(
        texts, rows(corpus_data, "benchmark", "item_id", "text"), 13
    )

    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    assert to_multiset(
        queries.benchmark_contamination(spark, corpus_data)
    ) == to_multiset(
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hash_item_ids(item_ids),
            0 < n_words <= 20 * n_matched,
        )
        for doc_id, (n_words, n_matched, item_ids) in zip(ids, hits, strict=True)
    )


def test_token_counts(spark, corpus_data):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")

    assert to_multiset(queries.token_counts(spark, corpus_data)) == to_multiset(
        (doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024)
        for doc_id, text in rows(corpus_data, "documents", "doc_id", "text")
        for n_tokens in [len(tokenizer.encode(text or "", add_special_tokens=False))]
    )


def test_repeated_passages(spark, corpus_data):
    ids, texts = zip(*rows(corpus_data, "documents", "doc_id", "text"), strict=True)

    def build_expected_row(doc_id, text, spans, passages):
        n_bytes = len((text or "").encode())
        kept_bytes = brute_force.kept_bytes(text, spans)
        removal_stats = (
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        return (
            doc_id,
            n_bytes,
            *removal_stats,
            sum(end - start for start, end in passages),
            len(passages),
        )

    word_spans = brute_force.repeated_word_spans(texts, 400, 51, whole_words=True)
    expected = map(
        build_expected_row,
        ids,
        texts,
        brute_force.repeated_spans(texts, 400),
        word_spans,
    )
    assert to_multiset(queries.repeated_passages(spark, corpus_data)) == to_multiset(
        expected
    )


def test_reports_repeats_over_fifty_words_even_below_byte_threshold(spark, tmp_path):
    words = [f"w{i:03}" for i in range(101)]
    long_passage = " ".join(words[:51])
    short_passage = " ".join(words[51:])
    texts = [
        f"{long_passage} one",
        long_passage.replace(" ", "\n"),
        f"{short_passage} two",
        f"{short_passage} six",
    ]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "documents.parquet"
    )

    result_df = queries.repeated_passages(spark, str(tmp_path))

    assert to_multiset(
        result_df.select("doc_id", "n_removed", "n_passage_bytes", "n_passages")
    ) == to_multiset(
        [
            (0, 0, len(long_passage), 1),
            (1, 0, len(long_passage), 1),
            (2, 0, 0, 0),
            (3, 0, 0, 0),
        ]
    )


@pytest.mark.parametrize("query", [queries.document_quality, queries.source_mixture])
def test_returns_one_decision_per_document(spark, corpus_data, query):
    decisions = query(spark, corpus_data).collect()

    assert to_multiset(row[:1] for row in decisions) == to_multiset(
        rows(corpus_data, "documents", "doc_id")
    )
    assert {row[-1] for row in decisions} == {True, False}


def test_license_labels(spark, corpus_data):
    result_df = queries.license_labels(spark, corpus_data)

    assert_matches_statement(result_df, "license_mentions", corpus_data, "documents")
    labels = to_multiset(result_df.select("base_labels", "labels"))
    assert {("cc-by", "cc-by,cc-by-nc"), ("", "")} <= labels.keys()
    assert all(
        set(base.split(",")) <= {"", *extended.split(",")} for base, extended in labels
    )


def test_url_verdicts(spark, corpus_data):
    result_df = queries.url_verdicts(spark, corpus_data)

    rule_verdicts_df = result_df.selectExpr(
        "*", "if(rule IS NULL, NULL, verdict) AS rule_verdict"
    )
    assert_matches_statement(rule_verdicts_df, "url_rulings", corpus_data, "pages")


def test_warc_round_trip(spark, corpus_data):
    input_rows = rows(corpus_data, "pages", "page_id", "html")
    pages = [(page_id, (html or "").encode()) for page_id, html in input_rows]

    def build_expected_row(page_id, payload):
        original_id = max(i for i, other in pages if other == payload and i is not None)
        record_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return page_id, len(payload), digest, *record_fields

    assert to_multiset(queries.warc_round_trip(spark, corpus_data)) == to_multiset(
        build_expected_row(*page) for page in pages
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
