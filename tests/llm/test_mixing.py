"""Tests for raking to target marginals and sampling documents."""

import random

import pytest
from pyspark.sql.functions import col

from riskloom.llm.mixing import TemperatureSampling, mix, with_text_profile
from riskloom.operators import joins
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    create_df_with_clashing_columns,
)
from tests.support import assert_same_rows

SIZED_DOCS_SCHEMA = "doc_id bigint, size bigint, source string, lang string, topic int"


def corpus(spark, num_docs=6000):
    rng = random.Random(1)
    rows = []
    for doc_id in range(num_docs):
        source = rng.choices(["web", "books", "code", None], (6, 2, 1, 1))[0]
        lang = rng.choices(["en", "de"], (8, 2) if source == "web" else (5, 5))[0]
        rows.append(
            (doc_id, rng.randint(50, 150), source, lang, rng.choice([0, 0, 1, 2]))
        )
    edge_cases = [
        (None, None, "web", "en", 0),
        (-1, -5, "web", "en", 0),
        (-2, 0, "void", None, None),
    ]
    return create_df_with_clashing_columns(
        spark, [*rows, rows[0], *edge_cases], SIZED_DOCS_SCHEMA
    )


def make_marginals():
    source_weights = {"web": 4, "books": 4, None: 2, "absent": 7}
    return [
        (col("source"), source_weights),
        (col("lang"), TemperatureSampling(0)),
        (col("topic"), TemperatureSampling(1)),
    ]


def test_expected_and_sampled_tokens_match_all_marginals(spark):
    docs = corpus(spark)

    mixed = mix(docs, col("size"), make_marginals(), token_share=0.3)

    assert mixed.select("doc.*").columns == docs.columns
    pdf = mixed.select(
        "doc.source", "doc.lang", "doc.topic", *mixed.columns[1:]
    ).toPandas()
    pdf = pdf.fillna({"source": "none"})
    token_budget = 0.3 * pdf.tokens.sum()
    target_shares = {
        "source": {"web": 0.4, "books": 0.4, "none": 0.2, "code": 0, "void": 0},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": dict(pdf.groupby("topic").tokens.sum() / pdf.tokens.sum()),
    }
    for weights, tolerance in ((pdf.probability, 1e-4), (pdf.selected, 0.04)):
        for column, shares in target_shares.items():
            actual = (pdf.tokens * weights).groupby(pdf[column]).sum() / token_budget
            assert dict(actual) == pytest.approx(shares, abs=tolerance)
    assert len(pdf) == docs.count()


def test_category_with_too_few_tokens_is_fully_selected(spark):
    mixed = mix(
        corpus(spark, 500), col("size"), [(col("source"), {"web": 1, "code": 1})]
    )

    code_docs = mixed.where("doc.source = 'code'").select("probability", "selected")
    assert set(to_multiset(code_docs)) == {(1.0, True)}


def test_sample_is_independent_of_broadcast_and_partitioning(spark, monkeypatch):
    def collect_sample(docs):
        mixed = mix(docs, col("size"), make_marginals(), max_sweeps=2)
        return mixed.select("doc.doc_id", "probability", "selected").collect()

    in_memory_sample = collect_sample(corpus(spark, 500))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)

    assert_same_rows(
        collect_sample(corpus(spark, 500).repartition(5)), in_memory_sample
    )


def test_text_profile_counts_words_and_ignores_word_order(spark):
    texts = [generate_text(seed, 300) for seed in range(40)]
    reversed_texts = [" ".join(reversed(text.split())) for text in texts]
    rows = [*enumerate(texts), *enumerate(reversed_texts), *make_edge_case_documents()]

    actual = (
        with_text_profile(create_df_with_clashing_columns(spark, rows))
        .select("doc_id", "profile.*")
        .collect()
    )

    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (i, len(brute_force.words(t))) for i, t in rows
    )
    doc_topics = {(row.doc_id, row.topic) for row in actual if row.doc_id in range(40)}
    assert len(doc_topics) == 40
    assert len({topic for _, topic in doc_topics}) > 2
