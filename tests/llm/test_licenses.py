"""Tests for license phrase matching and the containment join."""

import random

import pytest

from riskloom.llm.licenses import (
    TEMPLATES,
    LicenseTemplate,
    max_template_words,
    scan_licenses,
)
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    create_df_with_clashing_columns,
)


def find_notices_brute_force(text, templates, containment):
    words = brute_force.words(text)
    step = max_template_words(templates)
    matches = set()
    for start in range(0, max(len(words) - step, 1), step):
        block = set(words[start : start + 2 * step])
        for label, name, notice in templates:
            template_words = set(brute_force.words(notice))
            score = len(template_words & block) / len(template_words)
            if score >= containment and block.issuperset(brute_force.words(name)):
                matches.add((start, label, score))
    return tuple(sorted(matches))


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_filters_retain_all_matching_blocks(spark, containment):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(25)]
    templates = [
        LicenseTemplate(f"t{size}", words[0] * (size % 2), " ".join(words))
        for size in range(2, 10)
        for words in [rng.sample(vocabulary[:18], size)]
    ]
    docs = [
        (n, " ".join(rng.choices(vocabulary, range(25, 0, -1), k=n))) for n in range(90)
    ]

    actual = scan_licenses(
        create_df_with_clashing_columns(spark, docs), {}, templates, containment
    ).collect()

    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.notices))) for row in actual
    ) == to_multiset(
        (doc_id, find_notices_brute_force(text, templates, containment))
        for doc_id, text in docs
    )


def test_detects_reworded_and_wrapped_notice_at_any_offset(spark):
    (notice,) = (template.text for template in TEMPLATES if template.label == "bsd")
    reworded = notice.replace("following", "below").replace(", ", ",\n * ").upper()
    docs = [
        (offset, f"{generate_text(offset, offset)}\n{reworded}") for offset in range(60)
    ]

    actual = scan_licenses(create_df_with_clashing_columns(spark, docs)).collect()

    assert [{notice.label for notice in row.notices} for row in actual] == [
        {"bsd"}
    ] * len(docs)


def test_matches_every_phrase_occurrence_on_word_boundaries(spark):
    docs = [(1, "CC-BY cc by, the MIT\nLicense"), *make_edge_case_documents()]
    docs += [(2, "admit license, MIT licensed, MİT license, cc")]

    actual = scan_licenses(create_df_with_clashing_columns(spark, docs)).collect()

    expected_mentions = {1: ((0, "cc-by"), (2, "cc-by"), (5, "mit"))}
    assert to_multiset(
        (row.doc_id, row.n_words, tuple(map(tuple, row.mentions))) for row in actual
    ) == to_multiset(
        (doc_id, len(brute_force.words(text)), expected_mentions.get(doc_id, ()))
        for doc_id, text in docs
    )
