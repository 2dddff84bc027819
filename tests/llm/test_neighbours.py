"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from riskloom.llm.neighbours import (
    nearest_neighbours,
    quantise,
    generate_candidate_pairs,
)
from tests.llm import brute_force
from tests.llm.support import to_multiset, create_df_with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_vectors():
    rng = np.random.default_rng(3)
    vectors = (
        (rng.normal(size=(150, 8)) * rng.lognormal(size=(150, 1))).astype("f4").tolist()
    )
    duplicate_vectors = [(vec_id, vectors[0]) for vec_id in range(200, 280)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0, None] * 4,
        [math.nan] * 8,
        [math.inf] * 8,
    ]
    low_dim_vectors = [
        (400, [1.0, 2.0]),
        (401, [2.0, 1.0]),
        (410, [2.0**-120, 2.0**100]),
    ]
    id_edge_cases = [
        (10, vectors[10]),
        (11, vectors[11]),
        (11, vectors[11]),
        (None, vectors[1]),
    ]
    return [
        *enumerate(vectors),
        *duplicate_vectors,
        *enumerate(invalid_vectors, 300),
        *low_dim_vectors,
        *id_edge_cases,
    ]


@pytest.mark.parametrize("blocks", [{}, {"block_values": 150, "merge_width": 3}])
def test_neighbours_and_scores_match_brute_force(spark, blocks):
    rows = make_vectors()
    queries = [
        row for row in rows if row[0] is None or row[0] % 10 == 0 or row[0] >= 300
    ]
    input_dfs = [
        create_df_with_clashing_columns(spark, data, VECTORS_SCHEMA)
        for data in (queries, rows)
    ]

    actual = nearest_neighbours(*input_dfs, 5, **blocks)

    assert to_multiset(actual) == to_multiset(brute_force.neighbours(queries, rows, 5))


def test_bounds_prune_most_pairs_and_retain_true_neighbours():
    points = np.random.default_rng(5).normal(size=(3000, 64))

    tiles = generate_candidate_pairs(quantise(points[:200]), quantise(points), 20)
    candidate_pairs = {
        pair for rows, columns in tiles for pair in zip(rows, columns, strict=True)
    }

    nearest = np.argsort(-points[:200] @ points.T)[:, :20]
    assert {
        (row, column) for row in range(200) for column in nearest[row]
    } <= candidate_pairs
    assert len(candidate_pairs) < 200 * 60


def test_empty_candidates_return_no_neighbours(spark):
    queries, empty_candidates = (
        create_df_with_clashing_columns(spark, data, VECTORS_SCHEMA)
        for data in ([(1, [1.0])], [])
    )

    assert nearest_neighbours(queries, empty_candidates).collect() == []
