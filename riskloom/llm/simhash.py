"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprints that
share a key are grouped into a bounded-size bucket, where their Hamming distances are verified.
Buckets emit a spanning forest instead of all matching pairs, so edges never outnumber key rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskloom.llm import golay
from riskloom.llm.corpus import (
    DOC_KEY,
    doc_key,
    select_keyed_texts,
    semi_join_on_doc_key,
    anti_join_on_doc_key,
)
from riskloom.llm.workers import Columns, map_text_to_columns, map_batches
from riskloom.operators.components import connected_components
from riskloom.operators.hot_keys import join_materialized
from riskloom.operators.joins import union_all, with_group_aggregates
from riskloom.scratch import release_materialized, materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
# Maximum fingerprints per bucket. Larger buckets are split without losing any matches.
BUCKET_SIZE = 1024

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    bit_votes = np.zeros(64, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's document key, ``doc_id``, ``fingerprint`` and near-duplicate cluster.

    Clusters are the connected components of the graph linking fingerprints within Hamming distance
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the cluster, and ``is_first``
    flags that document.

    Null and empty texts have fingerprint zero and are matched like any other. Texts are not
    truncated. Duplicate rows are preserved. Null ids rank last, and ties on id are broken by text
    hash. Other columns are ignored. Empty input produces an empty result.
    """
    fingerprints = materialize(
        map_text_to_columns(
            select_keyed_texts(docs, "doc_id"),
            partial(_fingerprint_batch, shingle_words),
            "fingerprint bigint",
        )
    )
    rank = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    fingerprint_stats = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(rank).alias("rank"), count("*").alias("copies")
        )
    )
    edges = build_fingerprint_edges(
        fingerprint_stats.select("fingerprint"), max_distance, bucket_size
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = fingerprint_stats.join(roots, "fingerprint", "left")
    duplicates = with_roots.filter("copies > 1 OR root IS NOT NULL").select(
        "fingerprint", "rank", coalesce("root", "fingerprint").alias("root")
    )
    with_min_rank = with_group_aggregates(
        materialize(duplicates),
        ["root"],
        [F.min("rank").alias("first")],
        ["fingerprint"],
    )
    min_rank_lookup = materialize(with_min_rank.select("fingerprint", "first"))
    min_rank = coalesce("first", rank)
    return join_materialized(
        fingerprints, min_rank_lookup, ["fingerprint"], DOC_KEY, "left"
    ).select(
        *fingerprints.columns,
        min_rank["doc_id"].alias("component_id"),
        (min_rank == rank).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` cluster, preserving all columns.

    If several rows share the first document's id and text, a hash of the row breaks the tie.
    """
    clusters = near_duplicates(docs, shingle_words, max_distance)
    key_counts = clusters.groupBy(*DOC_KEY, "is_first").count()
    duplicate_keys = materialize(key_counts.filter("NOT is_first OR count > 1"))
    unique_docs = anti_join_on_doc_key(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = semi_join_on_doc_key(docs, tied_keys).select(
        *doc_key(), struct("*").alias("row")
    )
    deduplicated = tied_rows.groupBy(*DOC_KEY).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Build an edge list (``one``, ``other``) over distinct fingerprints.

    The edges yield the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys cover up to {golay.MAX_DISTANCE} bits, not {max_distance}."
        )
    if bucket_size < 2**max_distance:
        raise ValueError(
            f"Buckets cannot be split below {2**max_distance} fingerprints."
        )
    keys = materialize(
        map_batches(
            fingerprints, _explode_bucket_keys, "key bigint, fingerprint bigint"
        )
    )
    find_edges = partial(_find_spanning_edges, max_distance)
    edge_dfs = []
    while True:
        skewed_buckets = materialize(
            _find_skewed_buckets(keys, bucket_size, max_distance + 1)
        )
        with_masks = join_materialized(
            keys, skewed_buckets, ["key"], ["fingerprint"], "left"
        )
        buckets = (
            with_masks.filter("masks IS NULL")
            .repartition("key")
            .groupBy("key")
            .agg(collect_list("fingerprint").alias("members"))
            .filter("size(members) > 1")
        )
        edge_dfs.append(
            materialize(map_batches(buckets, find_edges, "one bigint, other bigint"))
        )
        if skewed_buckets.isEmpty():
            release_materialized(keys)
            return union_all(edge_dfs)
        exploded = with_masks.select(
            "key", "fingerprint", explode("masks").alias("mask")
        )
        split_keys = exploded.selectExpr(
            "xxhash64(key, mask, fingerprint & mask) AS key", "fingerprint"
        )
        previous_keys = keys
        keys = materialize(split_keys)
        release_materialized(previous_keys)


def _find_skewed_buckets(
    keys: DataFrame, bucket_size: int, num_masks: int
) -> DataFrame:
    """Return the keys of oversized buckets, with ``masks`` that partition their varying bits.

    The mask count is one more than the maximum Hamming distance, so by the pigeonhole principle
    every near-duplicate pair is equal under at least one mask.
    """
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    bucket_stats = keys.groupBy("key").agg(
        count("*").alias("size"), varying_bits.alias("varying")
    )
    bits_expr = "filter(transform(sequence(0, 63), at -> varying & shiftleft(1L, at)), bit -> bit <> 0)"

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(expr(bits_expr), lambda _, i: i % num_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = array(*map(build_mask, range(num_masks)))
    return bucket_stats.filter(col("size") > bucket_size).select(
        "key", masks.alias("masks")
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> Columns:
    return {
        "fingerprint": [fingerprint(text, shingle_words) for text in texts.to_pylist()]
    }


def _explode_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        indices, keys = golay.fuzzy_keys(fingerprints)
        yield {"key": keys, "fingerprint": fingerprints[indices]}


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a spanning forest of the near-duplicate pairs in each batch of buckets.

    Each member is compared with those at offsets 1, 2, ..., vectorized across all buckets.
    """
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        unique_members, nodes = np.unique(members, return_inverse=True)
        roots = np.arange(len(unique_members))
        indices = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_ends[indices]]
            differing_bits = (members[indices] ^ members[indices + offset]).view(
                np.uint64
            )
            matches = indices[np.bitwise_count(differing_bits) <= max_distance]
            roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        has_parent = roots != np.arange(len(roots))
        yield {
            "one": unique_members[has_parent],
            "other": unique_members[roots[has_parent]],
        }


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the given edges and return each node's root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
