"""Tests for detecting and removing benchmark contamination in training documents."""

import random

import pytest

from riskloom.llm.contamination import measure_contamination, decontaminate
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    create_df_with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def assert_hits_match_brute_force(spark, docs, items, window=13):
    actual = measure_contamination(
        create_df_with_clashing_columns(spark, docs),
        create_df_with_clashing_columns(spark, items, ITEMS_SCHEMA),
        window,
    )

    expected = brute_force.benchmark_hits([text for _, text in docs], items, window)
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in actual.collect()
    ) == to_multiset(
        (doc_id, *metrics) for (doc_id, _), metrics in zip(docs, expected, strict=True)
    )


def test_matches_full_ngrams_ignoring_case_and_punctuation(spark):
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(words))] * 2 + [(2, "Short ÖNE, here"), (3, None), (4, "?!")]
    items += [
        (None, generate_text(907, 20)),
        (5, generate_text(904, 30)),
        (6, generate_text(903, 60_000)[-300:]),
    ]
    docs = [
        (1, "--".join(words[3:16]).upper()),
        (2, " ".join(words[3:15])),
        (3, " ".join(words[15:20])),
        (4, " ".join([*words[:20], "gap", *words[20:]])),
        (5, "a short Öne\nhere, and a short öne here"),
    ]

    assert_hits_match_brute_force(spark, docs + make_edge_case_documents(), items)


@pytest.mark.parametrize("window", [5, 13])
def test_finds_all_ngrams_with_small_vocabulary(spark, nothing_is_small, window):
    rng = random.Random(window)

    def make_text(num_words):
        return " ".join(rng.choices("ab", (3, 1), k=num_words))

    items = [
        (length, make_text(length)) for length in (3, 4, 7, 8, 9, 12, 13, 14, 25, 60)
    ]
    docs = [(i, make_text(i)) for i in range(70)]
    assert_hits_match_brute_force(
        spark, [*docs, (99, "c d")], [*items, (1, "c")], window
    )


def test_drops_documents_at_five_percent_contamination(spark):
    item = generate_text(1, 13)
    rows = [
        (1, f"{item} {generate_text(2, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (None, item),
        (4, None),
    ]
    docs = create_df_with_clashing_columns(spark, rows)

    clean_docs = decontaminate(
        docs, create_df_with_clashing_columns(spark, [(1, item)], ITEMS_SCHEMA)
    )

    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs.select("doc_id")) == to_multiset([(2,), (4,)])


def test_empty_benchmark_produces_no_matches(spark):
    assert_hits_match_brute_force(spark, [(1, generate_text(1, 30))], [])
