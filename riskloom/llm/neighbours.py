"""Exact k-nearest-neighbour search by inner product, using a block matrix join on int8 codes.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks forms a
tile that one task multiplies using int8 codes. Each vector's quantisation error bounds the error of
its inner products. A pair is retained if its upper bound is at least the k-th largest lower bound,
and only retained pairs are rescored in double precision, so recall is 100%. Each tile produces a
sorted top-k list per query, and the lists are heap-merged in rounds with bounded fan-in.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from riskloom.llm.workers import Columns, to_list_array, map_batches, configure_workers
from riskloom.operators.duplicates import top_n_per_group
from riskloom.scratch import materialize
from riskloom.session import get_shuffle_partitions

DEFAULT_K = 20
# Approximate number of vector components per block.
BLOCK_VALUES = 1 << 20
MERGE_FAN_IN = 32

_DOT_PRODUCT_BATCH_SIZE = 1 << 19
_INT8_MAX = 127
# Tolerance for floating-point error in the bounds, relative to the norms of the two vectors.
_BOUND_EPSILON = 1e-9
_QUERY_KEY = ("query_id", "query_hash")
_TOP_K_SCHEMA = """query_id bigint, query_hash bigint, part bigint,
    nearest array<struct<score: double, vec_id: bigint>>"""


class QuantisedVectors(NamedTuple):
    """Vectors as ``codes * scales``, with L2 norms (``lengths``) and error norms (``losses``)."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    losses: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_K,
    block_values: int = BLOCK_VALUES,
    merge_width: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. The score is the inner product,
    accumulated sequentially in double precision, with ties broken by ascending id. Candidates with
    the query's id or a different dimension are excluded. If fewer than ``k`` remain, all are
    returned.

    Rows are dropped if the id is null, or if the vector is null, all zeros or contains a null or
    non-finite value. Query rows are deduplicated, while duplicate candidates can match once per
    occurrence. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = queries.sparkSession
    configure_workers(spark)
    valid_queries = materialize(_filter_valid_vectors(queries).distinct())
    valid_candidates = materialize(
        _drop_excess_duplicates(_filter_valid_vectors(candidates), k)
    )
    n_query_blocks, n_parts = (
        _block_count(df, block_values) for df in (valid_queries, valid_candidates)
    )
    n_partitions = get_shuffle_partitions(spark)

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        block_id = pmod(xxhash64("vec_id", "embedding"), lit(n_blocks))
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1).cast("long")))
        replicated = df.select(
            "*", block_id.alias(block_col), replica_id.alias(replica_col)
        )
        return replicated.repartition(n_partitions, "row", "part").groupBy(
            "row", "part"
        )

    top_k = (
        group_by_tile(
            valid_queries.withColumn("hash", xxhash64("embedding")),
            "row",
            n_query_blocks,
            "part",
            n_parts,
        )
        .cogroup(
            group_by_tile(valid_candidates, "part", n_parts, "row", n_query_blocks)
        )
        .applyInArrow(lambda left, right: _search_tile(k, left, right), _TOP_K_SCHEMA)
    )
    while n_parts > 1:
        n_parts = math.ceil(n_parts / merge_width)
        grouped = top_k.groupBy(*_QUERY_KEY, (col("part") % n_parts).alias("part")).agg(
            collect_list("nearest").alias("lists")
        )
        top_k = map_batches(grouped, partial(_merge_top_k, k), _TOP_K_SCHEMA)
    return top_k.select("query_id", posexplode("nearest")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "col.score"
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise non-zero vectors to int8 with a per-vector scale."""
    scales = np.abs(vectors).max(axis=1, keepdims=True) / _INT8_MAX
    scaled = vectors / scales
    codes = np.rint(scaled).astype(np.int8)
    norms, error_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (scaled, scaled - codes)
    )
    scales = scales.ravel()
    return QuantisedVectors(
        codes, scales, norms * scales, (error_norms + _BOUND_EPSILON * norms) * scales
    )


def generate_candidate_pairs(
    queries: QuantisedVectors, candidates: QuantisedVectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and candidate indices of all possible top-``k`` pairs, batched by query."""
    n_candidates, dimension = candidates.codes.shape
    # BLAS only supports floats, so use one wide enough to represent the integer sums exactly.
    dtype = np.float32 if dimension * _INT8_MAX**2 < 1 << 24 else np.float64
    codes = candidates.codes.T.astype(dtype)
    # By the Cauchy-Schwarz inequality, the error is at most |q'| |x - x'| + |q - q'| |x|.
    query_terms = np.column_stack([queries.lengths + queries.losses, queries.losses])
    candidate_terms = np.vstack([candidates.losses, candidates.lengths])
    batch_size = max(_DOT_PRODUCT_BATCH_SIZE // n_candidates, 1)
    kth_index = max(n_candidates - k, 0)
    for start in range(0, len(queries.codes), batch_size):
        batch_slice = slice(start, start + batch_size)
        estimates = queries.codes[batch_slice].astype(dtype) @ codes * candidates.scales
        error_bounds = (
            query_terms[batch_slice]
            / queries.scales[batch_slice, None]
            @ candidate_terms
        )
        thresholds = np.partition(estimates - error_bounds, kth_index, axis=1)[
            :, [kth_index]
        ]
        rows, columns = np.nonzero(estimates + error_bounds >= thresholds)
        yield rows + start, columns


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    return vectors.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id")
        & forall("embedding", is_finite)
        & exists("embedding", lambda value: value != 0)
    )


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding, with at most ``k`` rows each.

    Identical embeddings tie, so only the ``k`` smallest ids other than the query's can be returned.
    """
    counts = vectors.groupBy("vec_id", "embedding").count()
    copy_number = explode(sequence(lit(1), least("count", lit(k))))
    smallest_ids = top_n_per_group(counts, ["embedding"], ["vec_id"], k + 1)
    return smallest_ids.withColumn("time", copy_number).select("vec_id", "embedding")


def _block_count(vectors: DataFrame, block_values: int) -> int:
    (n_values,) = vectors.agg(F.sum(size("embedding"))).first()
    return math.ceil((n_values or 1) / block_values)


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return each query's sorted top ``k`` candidates within one tile."""
    matches = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    # Over-fetch so that the pruning threshold stays valid even if the top rows are self-matches.
    max_self_matches = np.unique(candidate_ids, return_counts=True)[1].max(initial=0)
    queries_by_dim = _group_by_dimension(queries)
    candidates_by_dim = _group_by_dimension(candidates)
    for dimension in queries_by_dim.keys() & candidates_by_dim.keys():
        (query_rows, left), (candidate_rows, right) = (
            queries_by_dim[dimension],
            candidates_by_dim[dimension],
        )
        for rows, columns in generate_candidate_pairs(
            quantise(left), quantise(right), k + max_self_matches
        ):
            scores = np.zeros(len(rows))
            for component in range(dimension):
                scores += left[rows, component] * right[columns, component]
            rows = query_rows[rows]
            match_ids = candidate_ids[candidate_rows[columns]]
            order = np.lexsort((match_ids, -scores, rows))
            order = order[(match_ids != query_ids[rows])[order]]
            top_k = order[
                np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
            ]
            matches.append((rows[top_k], scores[top_k], match_ids[top_k]))

    rows, scores, match_ids = map(np.concatenate, zip(*matches, strict=True))
    order = np.argsort(rows, kind="stable")
    pairs = pa.StructArray.from_arrays(
        [scores[order], match_ids[order]], ["score", "vec_id"]
    )
    neighbour_lists = to_list_array(pairs, rows[order], len(queries))
    keys = queries.select(["vec_id", "hash", "part"]).rename_columns(
        [*_QUERY_KEY, "part"]
    )
    return keys.append_column("nearest", neighbour_lists)


def _group_by_dimension(vectors: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each embedding dimension to its row indices and a float64 matrix of those vectors."""
    embeddings = vectors["embedding"].combine_chunks()
    dimensions = embeddings.value_lengths().to_numpy()
    return {
        dimension: (
            rows,
            embeddings.take(rows)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, dimension),
        )
        for dimension in np.unique(dimensions).tolist()
        for rows in [np.flatnonzero(dimensions == dimension)]
    }


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_lists(neighbour_lists: pa.ListScalar) -> list[dict]:
        merged = heapq.merge(
            *neighbour_lists.as_py(), key=lambda pair: (-pair["score"], pair["vec_id"])
        )
        return list(islice(merged, k))

    for batch in batches:
        keys = {name: batch[name] for name in (*_QUERY_KEY, "part")}
        yield {**keys, "nearest": list(map(merge_lists, batch["lists"]))}
