"""Tests for the quality classifiers and site priors."""

import pytest
from pyspark.sql.functions import col, expr

from riskloom.llm import settings
from riskloom.llm.corpus import read_table
from riskloom.llm.quality import drop_low_quality, score_quality, compute_site_priors
from riskloom.session import create_small_df
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    create_df_with_clashing_columns,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string, lang string"
LABELS_SCHEMA = "doc_id bigint, good boolean"


def priors_of(spark, sites):
    """Return the prior for one extra document scored 0.5 at each site, keyed by (host, path).

    Each site is a (host, path, good count, bad count) tuple.
    """
    rows = [
        (host, path, probability)
        for host, path, n_good, n_bad in sites
        for probability in [1.0] * n_good + [0.0] * n_bad + [0.5]
    ]
    scored_df = create_small_df(spark, rows, "host string, path string, chance double")
    counts_df, (prior,) = compute_site_priors(scored_df, [col("chance")])
    joined_df = scored_df.filter("chance = 0.5").join(counts_df, ["host", "path"])
    return {
        row[:2]: row[2] for row in joined_df.select("host", "path", prior).collect()
    }


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = settings.quality_criteria(labels.filter("doc_id % 4 > 0"))

    scored_df = score_quality(docs, train_labels, *settings.document_site())

    held_out = scored_df.join(labels.filter("doc_id % 4 = 0"), "doc_id").groupBy(
        "quality", "toxic"
    )
    keep_rates = {
        row[:2]: row[2] for row in held_out.agg(expr("avg(int(keep))")).collect()
    }
    assert keep_rates[1, 0] >= 0.99
    assert keep_rates[0, 0] <= 0.02
    assert keep_rates[1, 1] <= 0.1


def test_generalises_to_unseen_word_forms(spark):
    def make_text_with_word_forms(seed, n_forms):
        return " ".join(
            [
                generate_text(seed, 80),
                *(f"grobb{seed}x{form}" for form in range(n_forms)),
            ]
        )

    rows = [
        (n, make_text_with_word_forms(n, 1 if n % 4 else 3), "site", "en")
        for n in range(160)
    ]
    labels = create_small_df(spark, [(n, n % 4 > 0) for n in range(80)], LABELS_SCHEMA)

    filtered_df = drop_low_quality(
        create_df_with_clashing_columns(spark, rows, SOURCE_DOCS_SCHEMA),
        labels,
        *settings.document_site(),
    )

    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        (n,) for n in range(160) if n % 4
    )


def test_sparse_site_priors_shrink_towards_parent_level(spark):
    large = [(f"good{n}", path, 90 + n, 10 - n) for n in range(6) for path in "ab"]
    mixed = [("mixed", "forum", 20, 80), ("mixed", "news", 95, 5), ("tiny", "a", 0, 1)]
    spam = [("spam", "a", 5, 95), ("spam", "b", 3, 97)]
    unseen = [("spam", "new", 0, 0), ("good0", "new", 0, 0), ("unseen", "a", 0, 0)]

    priors = priors_of(spark, [*large, *mixed, *spam, *unseen])

    assert priors["spam", "new"] < 0.1 < 0.85 < priors["good0", "new"]
    assert priors["mixed", "forum"] < 0.3 < 0.85 < priors["mixed", "news"]
    assert priors["unseen", "a"] == pytest.approx(0.77, abs=0.01)
    assert priors["spam", "a"] < 0.3 < priors["tiny", "a"] < priors["unseen", "a"]


def test_site_priors_ignore_sampling_noise(spark):
    priors = priors_of(
        spark, [(f"host{n}", "a", 40 + n % 3, 10 - n % 3) for n in range(9)]
    )

    assert max(priors.values()) - min(priors.values()) < 0.001


def test_drops_spam_and_preserves_edge_case_rows(spark, nothing_is_small):
    good_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(40)]
    spam_rows = [(doc_id, "BUY!!! " * doc_id) for doc_id in range(40, 60)]
    edge_case_rows = [row for row in make_edge_case_documents() if row[0] != 903]
    rows = [
        (*row, None if n % 3 else "site", None)
        for n, row in enumerate(good_rows + spam_rows + edge_case_rows)
    ]
    labels = [(doc_id, doc_id < 40) for doc_id in range(0, 60, 2)]
    labels += [
        (0, True),
        (1, None),
        (None, False),
        (777, False),
        (900, True),
        (902, True),
    ]
    docs = create_df_with_clashing_columns(
        spark, [*rows, (None, "BUY!!! " * 90_000, "site", "en")], SOURCE_DOCS_SCHEMA
    )

    filtered_df = drop_low_quality(
        docs, create_small_df(spark, labels, LABELS_SCHEMA), *settings.document_site()
    )

    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        good_rows + edge_case_rows
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs = create_df_with_clashing_columns(
        spark,
        [(1, "some text", "site", "en"), (2, None, None, None)],
        SOURCE_DOCS_SCHEMA,
    )

    scored_df = score_quality(
        docs, create_small_df(spark, [], LABELS_SCHEMA), *settings.document_site()
    )

    assert to_multiset(scored_df.select("good_probability", "keep")) == to_multiset(
        [(0.5, True)] * 2
    )
