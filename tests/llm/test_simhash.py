"""Tests for SimHash fingerprints, Golay keys and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import golay
from riskloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    near_duplicates,
)
from riskloom.operators.components import connected_components
from riskloom.session import create_small_df
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    create_df_with_clashing_columns,
)


def corpus():
    base_text = generate_text(1, 700)
    near_duplicate_rows = [
        (doc_id, f"{base_text} {generate_text(doc_id, 3)}") for doc_id in range(10, 30)
    ]
    duplicate_rows = [(doc_id, generate_text(2, 50)) for doc_id in range(30, 60)]
    return [
        *near_duplicate_rows,
        *duplicate_rows,
        (None, generate_text(2, 50)),
        (5, generate_text(5, 200)),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b ",
        "One",
        "two  Words",
        "a b c a b c",
        "É\x1c é\xa0x y\x85z w",
        generate_text(3, 40_000),
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_matches_brute_force_simhash(text):
    assert fingerprint(text.encode()) % 2**64 == brute_force.simhash(text)


def test_golay_decoding_returns_one_index_inside_hamming_sphere_and_six_on_boundary():
    input_indices, _ = golay.decode_neighbours(
        np.array([0b0, 0b1, 0b101, 0b10101, 0b111 << 20])
    )

    assert np.bincount(input_indices).tolist() == [1, 1, 1, 6, 6]


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    variants = np.array(flip_masks, np.uint64) ^ np.uint64(
        random.Random(seed).getrandbits(64)
    )

    input_indices, keys = golay.fuzzy_keys(variants.view(np.int64))

    assert len(set(input_indices[np.isin(keys, keys[input_indices == 0])])) == len(
        flip_masks
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(7)
    variable_bits = rng.sample(range(64), 24)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(variable_bits, 4)) - 2**63
        for _ in range(150)
    }
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)

    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, bucket_size=16)
    )

    groups = brute_force.hamming_groups(fingerprints)
    assert to_multiset(components_df) == to_multiset(
        (v, min(group)) for v, group in groups.items() if len(group) > 1
    )


def test_near_duplicate_groups_match_brute_force(spark, nothing_is_small):
    actual = near_duplicates(create_df_with_clashing_columns(spark, corpus())).collect()

    rows = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    assert to_multiset(rows) == to_multiset(brute_force.near_duplicates(corpus()))
    assert len({simhash for _, simhash, component in rows if component == 10}) > 1


def test_deduplication_keeps_one_row_per_group(spark):
    docs = create_df_with_clashing_columns(spark, corpus())

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    expected = [5, 10, 30, 900, 903, 904, 905, 905, None]
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in expected
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="up to 3 bits"):
        build_fingerprint_edges(
            create_small_df(spark, [], "fingerprint bigint"), max_distance=4
        )
