"""Tests that compare token counts with the `tokenizers` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.merges import MergeTransducer, Vocabulary
from riskloom.llm.splitter import character_kinds, compose_prefixes
from riskloom.llm.tokens import count_tokens, count_text_tokens
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    create_df_with_clashing_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FILE = TOKENIZER_DIR / "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"'strelvmd 1!é\n\t\xa0\x1c\x85日😀",
    "  ",
    "=" * 9,
    "aaaaa",
    "<|endoftext|>",
    "<|endof",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=90).map(
    "".join
)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def transducer():
    return MergeTransducer(Vocabulary.load(FILE))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | EDGE_CASE_TEXTS, max_size=6))
def test_token_counts_match_library_for_arbitrary_text(
    transducer, library_count, texts
):
    counts = count_text_tokens(
        pa.array(texts, pa.string()), transducer, character_kinds()
    )

    assert counts.tolist() == list(map(library_count, texts))


def test_transition_cache_eviction_does_not_change_counts(library_count):
    small_cache_transducer = MergeTransducer(Vocabulary.load(FILE), max_transitions=7)
    text = generate_text(1, 500)

    assert count_text_tokens(
        pa.array([text]), small_cache_transducer, character_kinds()
    ) == [library_count(text)]


def test_prefix_scan_composes_maps_in_order():
    rng = np.random.default_rng(1)
    maps = np.array([rng.permutation(5) for _ in range(37)])

    expected = [maps[0]]
    for next_map in maps[1:]:
        expected.append(next_map[expected[-1]])
    assert np.array_equal(compose_prefixes(maps), expected)


def test_token_counts_match_library_for_edge_cases_and_long_runs(spark, library_count):
    docs = [
        *make_edge_case_documents(),
        (1, "ab" * 20_000),
        (2, " " * 5_000 + "x"),
        (3, "<|endoftext|>" * 2),
    ]

    assert to_multiset(
        count_tokens(create_df_with_clashing_columns(spark, docs), FILE)
    ) == to_multiset(
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in docs
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(TOKENIZER_DIR / "word_bpe_49k.json")
