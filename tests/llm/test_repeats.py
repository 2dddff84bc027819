"""Tests for suffix arrays and repeated passage removal."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import variable_sliding_argmin
from riskloom.llm.corpus import left_join_on_doc_key
from riskloom.llm.repeats import (
    strip_repeated_bytes,
    remove_repeats,
    find_repeated_spans,
)
from riskloom.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    create_df_with_clashing_columns,
)


def assert_removal_matches_brute_force(spark, docs, length, **options):
    actual = strip_repeated_bytes(
        create_df_with_clashing_columns(spark, docs), length, **options
    ).collect()

    expected_spans = brute_force.repeated_spans([text for _, text in docs], length)
    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == to_multiset(
        (doc_id, tuple(spans), brute_force.kept_bytes(text, spans))
        for (doc_id, text), spans in zip(docs, expected_spans, strict=True)
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=90),
    st.integers(1, 4),
    st.integers(1, 300),
)
def test_builds_sorted_suffix_array_and_matching_lcp_array(values, n_repeats, depth):
    content = bytes(values) * n_repeats
    text = np.frombuffer(content, np.uint8)

    suffixes = build_suffix_array(text, depth)
    lcp = build_lcp_array(text, suffixes, depth)

    prefixes = [content[offset : offset + depth] for offset in suffixes.order]
    assert sorted(suffixes.order) == list(range(len(content)))
    assert prefixes == sorted(prefixes)
    assert lcp[1:].tolist() == [len(commonprefix(pair)) for pair in pairwise(prefixes)]


def test_removes_only_repeats_meeting_minimum_length(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    docs = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}] {generate_text(2, 80)}"),
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, "a" * 400),
        (6, "b" * 401),
        (7, f"{generate_text(7, 100)} | {generate_text(7, 100)}"),
        (8, generate_text(903, 60_000)[30_000:90_000]),
        *make_edge_case_documents(),
    ]

    assert_removal_matches_brute_force(spark, docs, 400)


@pytest.mark.parametrize("length", [1, 11, 24])
def test_finds_repeats_across_many_small_shards(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 120))) for _ in range(60)]
    texts += [text[rng.randint(0, 30) :] + rng.choice(texts) for text in texts[:25]]

    assert_removal_matches_brute_force(
        spark, list(enumerate(texts)), length, shard_bytes=200
    )


def test_merges_frequent_passage_across_shards(spark, nothing_is_small):
    docs = [
        (n, f"{generate_text(n % 50, 9)}{generate_text(0, 5)}{generate_text(n, 9)}")
        for n in range(120)
    ]

    assert_removal_matches_brute_force(spark, docs, 50, shard_bytes=1000)


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(1, 40)), max_size=60))
def test_variable_sliding_argmin_selects_leftmost_minimum(pairs):
    values, widths = np.array(pairs, np.int64).reshape(-1, 2).T

    min_indices = variable_sliding_argmin(values.astype(np.uint64) << 32, widths)

    assert list(min_indices) == [
        start + values[start : start + width].argmin()
        for start, width in enumerate(widths)
    ]


@pytest.mark.parametrize(
    ("length", "words", "shard_bytes"), [(20, 5, 200), (400, 51, 20_000)]
)
def test_windows_end_at_byte_or_word_limit(spark, length, words, shard_bytes):
    rng = random.Random(length)
    sizes = [rng.randint(0, 6 * length) for _ in range(60)]
    texts = ["".join(rng.choices("aaabbé \n", k=size)) for size in sizes]
    texts += [
        text[rng.randint(0, 30) : length + 9] + rng.choice(texts) for text in texts[:40]
    ]
    rows = [*enumerate(texts), *(make_edge_case_documents() if words > 5 else [])]
    docs = create_df_with_clashing_columns(spark, rows)

    actual = left_join_on_doc_key(
        docs, find_repeated_spans(docs, length, shard_bytes, words), "cuts"
    ).collect()

    expected = brute_force.repeated_word_spans(
        [text for _, text in rows], length, words
    )
    assert to_multiset(
        (row.doc_id, *map(tuple, row.cuts.spans)) for row in actual if row.cuts
    ) == to_multiset(
        (doc_id, *spans)
        for (doc_id, _), spans in zip(rows, expected, strict=True)
        if spans
    )


@pytest.mark.parametrize(
    ("length", "words", "shard_bytes"), [(9, 2, 100), (20, 4, 300), (400, 51, 20_000)]
)
def test_passage_reporting_does_not_affect_removal(spark, length, words, shard_bytes):
    rng = random.Random(length)
    sizes = [rng.randint(0, 4 * length) for _ in range(40)]
    texts = ["".join(rng.choices("aaaabbbé  \n", k=size)) for size in sizes]
    texts += [
        text[rng.randint(0, 9) : length + 5] + rng.choice(texts) for text in texts[:15]
    ]
    texts += [
        text.replace("\n", rng.choice(" \t"), rng.randint(1, 40))
        for text in texts[9:35]
    ]
    line = "".join(rng.choices("cde ", k=length))
    texts += [line[1:], line[1:], f"{line[1:]} ", f"{line[1:]}\r", f"{line}\n {line}"]
    texts += [f"{line} \n{line}", f"{line}  {line}", None]
    docs = create_df_with_clashing_columns(spark, list(enumerate(texts)))

    actual = sorted(
        strip_repeated_bytes(docs, length, shard_bytes, passage_words=words).collect()
    )

    spans = brute_force.repeated_spans(texts, length)
    passages = brute_force.repeated_word_spans(texts, length, words, whole_words=True)
    assert [list(map(tuple, row.spans)) for row in actual] == spans
    assert [bytes(row.kept) for row in actual] == list(
        map(brute_force.kept_bytes, texts, spans)
    )
    assert [list(map(tuple, row.passages)) for row in actual] == passages


@pytest.mark.parametrize("copies", [1, 3])
def test_ignores_duplicates_below_byte_and_word_thresholds(spark, copies):
    docs = create_df_with_clashing_columns(
        spark, enumerate(["x" * 150] * copies)
    ).coalesce(1)

    actual = strip_repeated_bytes(docs, passage_words=51).collect()

    assert [row[1:] for row in actual] == [([], b"x" * 150, [])] * copies


def test_word_threshold_removes_repeats_over_fifty_words_regardless_of_wrapping(spark):
    letters = " ".join(random.Random(1).choices("abcdefgh", k=101))
    long_passage = letters[:101]
    short_passage = letters[102:]
    affected_rows = [
        (1, f"one {long_passage} two"),
        (2, "six\n" + long_passage.replace(" ", "\n")),
        (3, long_passage),
    ]
    unaffected_rows = [
        (4, f"one {short_passage} two"),
        (5, f"six {short_passage} ten"),
        (6, None),
        (7, ""),
    ]

    cleaned_df = remove_repeats(
        create_df_with_clashing_columns(spark, affected_rows + unaffected_rows),
        words=51,
    )

    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        [(1, "one two"), (2, "six"), *unaffected_rows]
    )


def test_removal_preserves_multibyte_characters_and_drops_emptied_documents(spark):
    passage = "0123456789"
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"cĩ{passage}èd"),
        (3, f" {passage}"),
        (4, None),
        (5, ""),
    ]
    docs = create_df_with_clashing_columns(spark, rows)

    cleaned_df = remove_repeats(docs, len(passage))

    assert cleaned_df.columns == docs.columns
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        [(1, "aééb"), (2, "cĩèd"), *rows[3:]]
    )
