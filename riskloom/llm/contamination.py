"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Documents and benchmark items are fingerprinted by selecting the minimum-hash n-gram from every run
of ``span`` words. Identical runs select the same n-gram, so every shared run of that length yields
a shared fingerprint. After joining on the fingerprints, each match is extended by comparing the
actual surrounding words, which also eliminates hash collisions.

A size-bounded Bloom filter of the benchmark fingerprints discards nearly all corpus fingerprints
before the join. It has no false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_set,
    decode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    reverse,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    zip_with,
)

from riskloom.llm.arrays import SpanHasher, TokenizedTexts, change_mask, sliding_argmin
from riskloom.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    anti_join_on_doc_key,
)
from riskloom.llm.workers import Columns, map_text_to_columns
from riskloom.operators.hot_keys import join_materialized
from riskloom.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / CONTAMINATION_DIVISOR of its words match.
CONTAMINATION_DIVISOR = 20

# The Bloom filter has one 64-bit block per benchmark fingerprint, capped at 32 MiB.
_MAX_BLOOM_BLOCKS = 1 << 22
_FINGERPRINTS_SCHEMA = """prints array<struct<
    fingerprint bigint, span int, at int, before binary, gram binary, after binary>>"""


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    contamination_divisor: int = CONTAMINATION_DIVISOR,
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of a benchmark item, or the entire item if shorter. A
    document word matches if it lies within an occurrence of a window. The result contains the
    document key, ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` (word offsets ``start``
    and exclusive ``end``), the sorted ``item_ids`` and ``contaminated``.

    On both sides, null and empty texts have no words and long texts are not truncated. Duplicate
    items count once; an item with a null ID still matches but is omitted from ``item_ids``.
    Duplicate documents each produce a row, and other columns are ignored. An empty benchmark
    produces no matches.
    """
    benchmark_fingerprints = materialize(_fingerprint_benchmark(benchmark, window))
    counts_by_span = dict(benchmark_fingerprints.groupBy("span").count().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_fingerprints, sum(counts_by_span.values()))
    )
    fingerprinted_docs = materialize(
        map_text_to_columns(
            select_keyed_texts(docs, "doc_id"),
            partial(_winnow_documents, window, sorted(counts_by_span), bitmap),
            f"n_words bigint, {_FINGERPRINTS_SCHEMA}",
        )
    )
    candidate_pairs = join_materialized(
        fingerprinted_docs.select(*DOC_KEY, inline("prints")),
        benchmark_fingerprints.withColumnsRenamed(
            {"before": "item_before", "after": "item_after"}
        ),
        ["fingerprint", "span", "gram"],
        [*DOC_KEY, "at"],
    )
    left_extent = _common_prefix_length(
        reverse(_split_words("before")), reverse(_split_words("item_before"))
    )
    right_extent = size(_split_words("gram")) + _common_prefix_length(
        _split_words("after"), _split_words("item_after")
    )
    match_span = struct(
        (col("at") - left_extent).alias("start"),
        (col("at") + right_extent).alias("end"),
    )
    matches = (
        candidate_pairs.withColumn("hit", match_span)
        .filter("hit.end - hit.start >= needed")
        .groupBy(*DOC_KEY)
        .agg(
            collect_set("hit").alias("spans"), collect_set("item_id").alias("item_ids")
        )
    )
    sorted_arrays = {
        name: sort_array(coalesce(name, array())) for name in ("spans", "item_ids")
    }
    n_hit = col("n_hit")
    return (
        fingerprinted_docs.drop("prints")
        .join(matches, list(DOC_KEY), "left")
        .withColumns(sorted_arrays)
        .withColumn("n_hit", _count_covered_words(col("spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (n_hit * contamination_divisor >= col("n_words")),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    contamination_divisor: int = CONTAMINATION_DIVISOR,
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, preserving all columns."""
    return anti_join_on_doc_key(
        docs,
        measure_contamination(docs, benchmark, window, contamination_divisor).filter(
            "contaminated"
        ),
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct item fingerprints with their context and minimum match length, ``needed``."""
    texts = benchmark.select("item_id", text_or_empty().cast("binary").alias("text"))
    fingerprinted_items = map_text_to_columns(
        texts, partial(_winnow_items, window), f"needed int, {_FINGERPRINTS_SCHEMA}"
    )
    return (
        fingerprinted_items.select("item_id", "needed", inline("prints"))
        .drop("at")
        .distinct()
    )


def _winnow_items(window: int, texts: pa.Array) -> Columns:
    """Fingerprint a batch of benchmark items.

    Spans of short items are rounded down to a power of two, which limits the number of span
    lengths at which documents must be fingerprinted.
    """
    words = TokenizedTexts(texts)
    min_match_lengths = np.minimum(words.counts, window)
    spans = np.where(
        min_match_lengths == window,
        window,
        1 << np.log2(np.maximum(min_match_lengths, 1)).astype(int),
    )
    fingerprints = []
    for span in np.unique(spans).tolist():
        positions, hashes = _winnow(words, span)
        uses_span = spans[words.owners[positions]] == span
        fingerprints += _attach_context(
            words, window, span, positions[uses_span], hashes[uses_span]
        )
    return {
        "needed": min_match_lengths,
        "prints": _group_by_text(fingerprints, len(texts)),
    }


def _winnow_documents(
    window: int, spans: Sequence[int], bitmap: Broadcast, texts: pa.Array
) -> Columns:
    words = TokenizedTexts(texts)
    bloom_blocks = bitmap.value
    fingerprints = []
    for span in spans:
        positions, hashes = _winnow(words, span)
        bitmasks = (
            1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        )
        is_candidate = (
            bloom_blocks[(hashes >> 18) % len(bloom_blocks)] & bitmasks == bitmasks
        )
        fingerprints += _attach_context(
            words, window, span, positions[is_candidate], hashes[is_candidate]
        )
    return {"n_words": words.counts, "prints": _group_by_text(fingerprints, len(texts))}


def _build_bloom_filter(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each fingerprint sets three bits in one block."""
    n_blocks = min(n_fingerprints + 1, _MAX_BLOOM_BLOCKS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))" for shift in (0, 6, 12)
    )
    block_index = pmod(shiftright("fingerprint", 18), n_blocks).alias("cell")
    populated_blocks = (
        fingerprints.groupBy(block_index)
        .agg(bit_or(expr(bitmask_sql)).alias("marks"))
        .toArrow()
    )
    bloom_blocks = np.zeros(n_blocks, np.int64)
    bloom_blocks[populated_blocks["cell"].to_numpy()] = populated_blocks[
        "marks"
    ].to_numpy()
    return bloom_blocks


def _ngram_size(span: int) -> int:
    """Return the n-gram size for a span, balancing chance matches against fingerprint density."""
    return span - span // 3


def _winnow(words: TokenizedTexts, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of the minimum-hash n-gram in each ``span``-word run of a text."""
    ngram_size = _ngram_size(span)
    hashes = SpanHasher(words.hashes).sliding(ngram_size)
    min_positions = sliding_argmin(hashes, span - ngram_size + 1)
    min_positions = min_positions[
        words.owners[: len(min_positions)] == words.owners[span - 1 :]
    ]
    positions = min_positions[change_mask(min_positions)]
    return positions, hashes[positions].view(np.int64)


def _attach_context(
    words: TokenizedTexts,
    window: int,
    span: int,
    positions: np.ndarray,
    hashes: np.ndarray,
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, fingerprint record), with context for any window containing the n-gram."""
    ngram_size = _ngram_size(span)
    for position, fingerprint in zip(positions.tolist(), hashes.tolist(), strict=True):
        text_index = words.owners[position]
        text_start, text_end = words.offsets[text_index : text_index + 2].tolist()
        before = words.spelled(
            max(text_start, position + ngram_size - window), position
        )
        after = words.spelled(position + ngram_size, min(text_end, position + window))
        yield text_index, (
            fingerprint,
            span,
            position - text_start,
            before,
            words.spelled(position, position + ngram_size),
            after,
        )


def _group_by_text(
    fingerprints: Sequence[tuple[int, tuple]], texts: int
) -> list[list[tuple]]:
    records_by_text = [[] for _ in range(texts)]
    for text_index, record in fingerprints:
        records_by_text[text_index].append(record)
    return records_by_text


def _split_words(column: str) -> Column:
    """Split a binary column into words, decoding as Latin-1 so comparisons are byte-exact."""
    return array_remove(split(decode(column, "ISO-8859-1"), " "), "")


def _common_prefix_length(left_words: Column, right_words: Column) -> Column:
    is_equal = zip_with(
        left_words, right_words, lambda left, right: left.eqNullSafe(right)
    )
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(covered.cast("long").alias("covered"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        return make_state(
            acc.covered + max_end - greatest(acc.reach, span.start), max_end
        )

    return aggregate(
        spans, make_state(lit(0), lit(0)), merge_span, lambda acc: acc.covered
    )
