"""Exact substring deduplication using per-shard suffix arrays.

A *window* is a substring of ``length`` bytes, or of a given number of words if that is shorter. It
is repeated if an identical window starts at any other position. Comparing all pairs of shards would
be quadratic in the corpus size, so the text is sharded by content:

1. Each window has an *anchor* (a minimizer): the minimum hash over its substrings of half the
   window limits. Identical windows share an anchor, so a window with a unique anchor is unique.
2. The candidate *regions* covering the remaining windows are sorted by minimum anchor and split
   into evenly sized shards. This co-locates similar regions and spreads hot passages over shards.
3. Each shard groups identical windows using its suffix array and longest common prefix (LCP)
   array. Duplicate regions are indexed once and share their results.
4. For anchors that also occur in other shards, the shard emits its distinct windows as a sorted
   run of 128-bit digests, range-partitioned by binary search. Each range merges its slices of all
   runs, then uses binary search to match the windows that were unique within their own shard.

A repeat of ``length`` bytes starts with a repeated window under any word limit. The same regions
and suffix arrays can therefore produce both the byte-based and the word-based result, which a shard
reports under two separate shard ids.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from riskloom.llm.arrays import (
    SpanHasher,
    change_mask,
    pack_texts,
    concat_ranges,
    variable_sliding_argmin,
)
from riskloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
    unique_column_name,
    left_join_on_doc_key,
)
from riskloom.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    build_suffix_array,
)
from riskloom.llm.windows import WindowRule
from riskloom.llm.workers import (
    SLICE_BYTES,
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    slice_batches,
)
from riskloom.operators.hot_keys import join_materialized
from riskloom.scratch import release_materialized, materialize
from riskloom.session import get_shuffle_partitions

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 1 << 18
# Upper limit on the average number of windows per merge range.
WINDOWS_PER_RANGE = 1 << 21

_DIGEST_DTYPE = np.dtype("S16")
_REGIONS_SCHEMA = f"""{DOC_KEY_SCHEMA}, home bigint, offset int, text binary, after_space boolean,
    pieces array<struct<start: int, windows: int, anchor: bigint, places: int, total: bigint>>"""
# A shard emits three kinds of rows, each populating exactly one of the structs.
_SHARD_REPORT_SCHEMA = f"""shard bigint,
    layout struct<{DOC_KEY_SCHEMA}, offset int, at int, listed boolean>,
    repeated struct<start int, end int>,
    run struct<range bigint, settled binary, lonely binary, places array<int>, sizes array<int>>"""
_CROSS_SHARD_MATCHES_SCHEMA = "shard bigint, places array<int>, sizes array<int>"
_REPORT_KINDS = ("layout", "repeated", "run")


def find_repeated_spans(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    words: int | None = None,
    list_only: bool = False,
) -> DataFrame:
    """Return ``spans``, the maximal repeated byte ranges, for each document key that has repeats.

    Spans are sorted structs of ``start`` and exclusive ``end``, as UTF-8 byte offsets. Every
    occurrence counts, including the first, even if its match is in the same document, overlaps it
    or is in a duplicate row. Windows never cross documents, so null, empty and short texts have
    none. Long texts are split across shards. Ids may be null, and other columns are ignored.

    If ``words`` is set, a sequence of that many words is also a window, even below ``length``
    bytes. Words are delimited by ASCII whitespace, and all such characters then compare equal.

    If ``list_only`` is set, ``words`` does not affect ``spans``. It instead adds a ``passages``
    column, containing the spans of repeated word-limited windows that begin at the start of a word.
    """
    if not 0 < length <= MAX_SHARD_BYTES - 2 * shard_bytes:
        raise ValueError(
            f"Windows of {length} bytes do not fit shards of {shard_bytes}."
        )
    if words is not None and words < 1:
        raise ValueError(f"A window must have at least one word, not {words}.")
    if list_only and words is None:
        raise ValueError("Passages can be listed only for a number of words.")
    rule = WindowRule(length, words)
    texts = select_keyed_texts(docs).filter(
        F.length("text") + len(rule.ending) >= rule.shortest
    )
    regions = _find_candidate_regions(texts, rule, max(shard_bytes // 8, 1))
    (total_bytes,) = regions.agg(F.sum(F.length("text"))).first()
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    range_count = max(n_partitions, (total_bytes or 0) // WINDOWS_PER_RANGE)
    sort_keys = ["home", "text_hash", "id_hash", "offset"]
    reports = materialize(
        map_batches(
            regions.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
                *sort_keys
            ),
            partial(_analyse_shards, rule, list_only, shard_bytes, range_count),
            _SHARD_REPORT_SCHEMA,
        )
    )
    release_materialized(regions)

    def select_report(name: str) -> DataFrame:
        return reports.filter(isnotnull(name)).select(
            col("shard").alias("shard"), f"{name}.*"
        )

    cross_shard_matches = (
        select_report("run")
        .groupBy("range")
        .applyInArrow(_merge_runs, _CROSS_SHARD_MATCHES_SCHEMA)
    )
    repeated = select_report("repeated").unionByName(
        cross_shard_matches, allowMissingColumns=True
    )
    spans = (
        select_report("layout")
        .groupBy("shard")
        .cogroup(repeated.groupBy("shard"))
        .applyInArrow(
            lambda layout, matches: _windows_to_document_spans(length, layout, matches),
            f"{DOC_KEY_SCHEMA}, listed boolean, start int, end int",
        )
    )
    output_filters = {"spans": ~col("listed")}
    if list_only:
        output_filters["passages"] = col("listed")
    aggregations = [
        sort_array(collect_set(when(condition, struct("start", "end")))).alias(name)
        for name, condition in output_filters.items()
    ]
    merged_spans = {
        name: _merge_overlapping_spans(col(name)) for name in output_filters
    }
    return spans.groupBy(*DOC_KEY).agg(*aggregations).withColumns(merged_spans)


def strip_repeated_bytes(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, repeated ``spans`` and the remaining ``kept`` bytes for each input row.

    Spans come from :func:`find_repeated_spans`. Null texts are treated as empty. A span boundary
    may split a multi-byte character, so ``kept`` is binary.

    ``passage_words`` adds ``passages``, the spans of repeats that start at a word and cover that
    many words or ``length`` bytes. They are informational: ``kept`` depends only on ``spans``.
    """
    texts = docs.select("doc_id", "text")
    include_passages = passage_words is not None
    repeats = find_repeated_spans(
        texts, length, shard_bytes, passage_words, list_only=include_passages
    )
    spans = coalesce("found.spans", array())
    passages = (
        [coalesce("found.passages", array()).alias("passages")]
        if include_passages
        else []
    )
    stripped_text = _bind_text_bytes(
        text_or_empty(), lambda content: _remove_spans(content, spans)
    )
    return left_join_on_doc_key(texts, repeats, "found").select(
        "doc_id",
        spans.alias("spans"),
        stripped_text.cast("binary").alias("kept"),
        *passages,
    )


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, words: int | None = None
) -> DataFrame:
    """Remove the spans returned by :func:`find_repeated_spans` from each document's ``text``.

    Partially covered characters are preserved so that texts remain valid UTF-8. A document is
    dropped if removing its spans leaves it empty or whitespace-only. All other rows and columns,
    including null texts, are unchanged.
    """
    repeats_col = unique_column_name(docs.columns, "found")
    text = col("text")
    spans = col(repeats_col)["spans"]
    stripped_text = _bind_text_bytes(
        text,
        lambda content: _remove_spans(
            content, _align_to_char_boundaries(content, spans)
        ),
    )
    return (
        left_join_on_doc_key(
            docs, find_repeated_spans(docs, length, words=words), repeats_col
        )
        .withColumn("text", when(spans.isNull(), text).otherwise(stripped_text))
        .filter(spans.isNull() | text.rlike(r"\S"))
        .drop(repeats_col)
    )


def _find_candidate_regions(
    texts: DataFrame, rule: WindowRule, longest: int
) -> DataFrame:
    """Materialize the text regions whose windows have an anchor that occurs more than once."""
    pieces = materialize(
        map_batches(
            texts,
            partial(_split_texts_into_pieces, rule, longest),
            f"{DOC_KEY_SCHEMA}, start int, windows int, anchor bigint, places int",
        )
    )
    anchor_counts = pieces.groupBy("anchor").agg(F.sum("places").alias("total"))
    repeated_anchors = materialize(anchor_counts.filter("total > 1"))
    piece = struct("start", "windows", "anchor", "places", "total")
    candidates = materialize(
        join_materialized(pieces, repeated_anchors, ["anchor"], [*DOC_KEY, "start"])
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(piece)).alias("pieces"))
    )
    release_materialized(pieces, repeated_anchors)
    regions = materialize(
        map_texts(
            texts.join(candidates.hint("shuffle_hash"), list(DOC_KEY)),
            partial(_extract_regions, rule, longest),
            _REGIONS_SCHEMA,
        )
    )
    release_materialized(candidates)
    return regions


def _split_texts_into_pieces(
    rule: WindowRule, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split texts into pieces, using overlapping segments of ``longest`` windows to bound size."""
    for batch in slice_batches(batches, SLICE_BYTES):
        segments = [
            (row, offset, text[offset : offset + longest + rule.length - 1])
            for row, text in enumerate(map(rule.prepared, batch["text"].to_pylist()))
            for offset in range(0, len(text) - rule.shortest + 1, longest)
        ]
        rows, offsets, texts = map(pa.array, zip(*segments, strict=True))
        keys = batch.select(DOC_KEY).take(rows)
        segment_batch = keys.append_column("offset", offsets).append_column(
            "text", texts
        )
        yield from map(
            partial(_group_windows_by_anchor, rule, longest),
            slice_batches([segment_batch], 2 * SLICE_BYTES),
        )


def _group_windows_by_anchor(
    rule: WindowRule, longest: int, batch: pa.RecordBatch
) -> Columns:
    """Group consecutive windows by anchor into pieces, counting anchor positions in ``places``."""
    content, offsets = pack_texts(batch["text"])
    anchor_ends = rule.halved.ends(content)
    cumulative_anchors = np.cumsum(
        np.bincount(anchor_ends, minlength=len(content) + rule.length)
    )
    hashes = SpanHasher(content).up_to(anchor_ends[: cumulative_anchors[len(content)]])
    window_ends = rule.ends(content)[: len(hashes)]
    anchor_positions = variable_sliding_argmin(
        hashes, cumulative_anchors[window_ends] - np.arange(len(hashes))
    )
    ends = np.searchsorted(window_ends, offsets[1:], "right").clip(
        offsets[:-1], offsets[:-1] + longest
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets[:-1]] = is_boundary[ends] = True

    # Find where the anchor position changes, then merge adjacent runs with equal hashes into pieces.
    change_points = np.flatnonzero(
        change_mask(anchor_positions) | is_boundary[: len(anchor_positions)]
    )
    anchors = hashes[anchor_positions[change_points]]
    first_indices = np.flatnonzero(change_mask(anchors) | is_boundary[change_points])
    starts = change_points[first_indices]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts < ends[rows]
    return {
        **{name: batch[name].take(rows[in_bounds]) for name in DOC_KEY},
        "start": (starts - offsets[rows] + batch["offset"].to_numpy()[rows])[in_bounds],
        "windows": np.diff(starts, append=len(anchor_positions))[in_bounds],
        "anchor": anchors[first_indices][in_bounds].view(np.int64),
        "places": np.diff(first_indices, append=len(change_points))[in_bounds],
    }


def _extract_regions(rule: WindowRule, longest: int, batch: pa.RecordBatch) -> Columns:
    """Merge each document's adjacent pieces and extract the text covered by their windows."""
    texts = [text + rule.ending for text in batch["text"].to_pylist()]
    pieces, rows = (
        batch["pieces"].flatten(),
        batch["pieces"].value_parent_indices().to_numpy(),
    )
    starts = pieces.field("start").to_numpy()
    ends = starts + pieces.field("windows").to_numpy()
    is_region_start = change_mask(rows, starts // longest) | (
        starts != np.roll(ends, 1)
    )
    first_indices = np.flatnonzero(is_region_start)
    rows, region_starts = rows[first_indices], starts[first_indices]
    # Leave room for the terminator in every region, so shards need not know which ones end a text.
    region_ends = (
        np.maximum.reduceat(ends, first_indices) + rule.length - 1 + len(rule.ending)
    )
    slices = [
        (texts[row], start, end)
        for row, start, end in zip(rows, region_starts, region_ends, strict=True)
    ]
    return {
        **{name: batch[name].take(rows) for name in DOC_KEY},
        "home": np.minimum.reduceat(pieces.field("anchor").to_numpy(), first_indices),
        "offset": region_starts,
        "text": [text[start:end] for text, start, end in slices],
        "after_space": [
            not start or text[start - 1 : start].isspace() for text, start, _ in slices
        ],
        "pieces": to_list_array(
            pieces, np.cumsum(is_region_start) - 1, len(first_indices)
        ),
    }


def _analyse_shards(
    rule: WindowRule,
    list_only: bool,
    shard_bytes: int,
    range_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    first_shard_id = TaskContext.get().partitionId() << 32
    analyse = partial(_analyse_shard, rule, list_only, range_count)
    reports = chain.from_iterable(map(analyse, slice_batches(batches, shard_bytes)))
    for shard_id, report in enumerate(reports, first_shard_id):
        for kind, fields in report.items():
            rows = pa.RecordBatch.from_pydict(fields).to_struct_array()
            null_cols = dict.fromkeys(_REPORT_KINDS, pa.nulls(len(rows)))
            yield {"shard": np.full(len(rows), shard_id), **null_cols, kind: rows}


def _analyse_shard(
    rule: WindowRule, list_only: bool, range_count: int, shard: pa.RecordBatch
) -> Iterator[dict[str, Columns]]:
    """Yield the shard's region layout, local repeats and sorted digest run for each result type."""
    regions, region_indices, copy_counts = _deduplicate_regions(shard)
    original, offsets = pack_texts(regions["text"])
    in_duplicate_region = np.repeat(copy_counts > 1, np.diff(offsets))
    normalised = np.frombuffer(rule.folded(original.tobytes()), np.uint8)
    is_window, is_cross_shard = _window_masks(regions, offsets, copy_counts)
    suffixes = build_suffix_array(normalised, rule.length)
    window_ends = rule.ends(normalised)
    lcp = build_lcp_array(normalised, suffixes, rule.length)
    layout = {
        **{name: shard[name] for name in (*DOC_KEY, "offset")},
        "at": offsets[region_indices],
    }

    def group_equal_windows(
        min_lcp: np.ndarray | int, is_valid: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        suffix_mask = is_valid[suffixes.order]
        return suffixes.order[suffix_mask], np.cumsum(lcp < min_lcp)[suffix_mask]

    def build_report(
        content: np.ndarray,
        window_rule: WindowRule,
        windows: np.ndarray,
        classes: np.ndarray,
        listed: bool,
    ) -> dict[str, Columns]:
        ends = window_rule.ends(content)
        is_repeated = np.zeros(len(content), bool)
        is_repeated[windows] = (
            np.bincount(classes)[classes] > 1
        ) | in_duplicate_region[windows]
        matches = np.flatnonzero(is_repeated)
        candidates = windows[change_mask(classes) & is_cross_shard[windows]]
        span_ends = matches + window_rule.bytes_to_cut(content, matches, ends[matches])
        _, span_starts, span_ends = _merge_shard_spans(offsets, matches, span_ends)
        run = _build_sorted_run(
            content,
            window_rule,
            candidates,
            ends[candidates],
            is_repeated[candidates],
            range_count,
        )
        return {
            "layout": {**layout, "listed": np.full(len(shard), listed)},
            "repeated": {"start": span_starts, "end": span_ends},
            # Use separate ranges per result type so that a window cannot match itself in the merge.
            "run": {**run, "range": run["range"] + listed * range_count},
        }

    is_eligible = (
        is_window & _word_start_mask(regions, normalised, offsets)
        if list_only
        else is_window
    )
    groups = group_equal_windows(
        window_ends[suffixes.order] - suffixes.order, is_eligible
    )
    yield build_report(normalised, rule, *groups, listed=list_only)
    if list_only:
        remaining_bytes = np.repeat(
            offsets[1:] - len(rule.ending), np.diff(offsets)
        ) - np.arange(len(normalised))
        windows, classes = group_equal_windows(
            rule.length, is_window & (remaining_bytes >= rule.length)
        )
        groups = _refine_classes(
            windows,
            classes,
            _whitespace_signatures(original, normalised, rule.length)[windows],
        )
        yield build_report(original, WindowRule(rule.length), *groups, listed=False)


def _deduplicate_regions(
    shard: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the distinct regions, each input row's region index and the row count per region."""
    text_ids = shard["text"].dictionary_encode().indices
    keys = np.column_stack([text_ids, shard["text_hash"], shard["offset"]])
    _, first_indices, inverse = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    return shard.take(first_indices), inverse.ravel(), np.bincount(inverse.ravel())


def _word_start_mask(
    regions: pa.RecordBatch, normalised: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the shard's bytes that start a word in their source document."""
    is_space = normalised == ord(" ")
    after_space = np.roll(is_space, 1)
    after_space[offsets[:-1]] = regions["after_space"].to_numpy(zero_copy_only=False)
    return after_space & ~is_space


def _merge_shard_spans(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted spans that touch or overlap in a region, returning region rows, starts, ends."""
    starts, ends = starts[starts < ends], ends[starts < ends]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    first_indices = np.flatnonzero(
        change_mask(rows) | (starts > np.roll(np.maximum.accumulate(ends), 1))
    )
    return (
        rows[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def _whitespace_signatures(
    original: np.ndarray, normalised: np.ndarray, length: int
) -> np.ndarray:
    """Compute signatures that distinguish ``length``-byte windows differing only in whitespace.

    A signature encodes the offset of the first byte changed by normalisation and the substring from
    there to the last changed byte. Consecutive windows often share it, so it is hashed only once.
    """
    positions = np.flatnonzero(original != normalised)
    change_points = np.union1d((positions - length + 1).clip(0), positions + 1)
    lo = np.searchsorted(positions, change_points)
    hi = np.searchsorted(positions, change_points + length)
    non_empty = np.flatnonzero(lo < hi)
    span_starts = positions[lo[non_empty]]
    span_ends = positions[hi[non_empty] - 1] + 1
    counts = np.diff(change_points)[non_empty]
    _, text_ids = np.unique(
        _hash_spans(original, span_starts, span_ends), return_inverse=True
    )
    starts = concat_ranges(change_points[non_empty], counts)
    signatures = np.zeros(len(original), np.int64)
    signatures[starts] = np.repeat(1 + text_ids * length + span_starts, counts) - starts
    return signatures


def _refine_classes(
    windows: np.ndarray, classes: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split equivalence classes by ``marks``, returning windows and new class ids in class order."""
    keys = classes * (marks.max(initial=0) + 1) + marks
    order = np.argsort(keys, kind="stable")
    return windows[order], np.cumsum(change_mask(keys[order]))


def _hash_spans(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    text = content.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.frombuffer(
        b"".join([xxh3_128_digest(text[start:end]) for start, end in spans]),
        _DIGEST_DTYPE,
    )


def _window_masks(
    regions: pa.RecordBatch, offsets: np.ndarray, copy_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-byte masks of all window starts and of those whose anchor is in other shards."""
    pieces = regions["pieces"].flatten()
    rows = regions["pieces"].value_parent_indices().to_numpy()
    starts, window_counts, anchors, anchor_counts, totals = (
        field.to_numpy() for field in pieces.flatten()
    )
    _, anchors = np.unique(anchors, return_inverse=True)
    in_other_shards = (
        np.bincount(anchors, anchor_counts * copy_counts[rows])[anchors] < totals
    )
    positions = concat_ranges(
        starts + (offsets[:-1] - regions["offset"].to_numpy())[rows], window_counts
    )
    is_window, is_cross_shard = np.zeros((2, offsets[-1]), bool)
    is_window[positions], is_cross_shard[positions] = True, np.repeat(
        in_other_shards, window_counts
    )
    return is_window, is_cross_shard


def _build_sorted_run(
    content: np.ndarray,
    rule: WindowRule,
    starts: np.ndarray,
    ends: np.ndarray,
    is_repeated: np.ndarray,
    range_count: int,
) -> Columns:
    """Sort and range-partition the window digests.

    ``settled`` holds windows already repeated within the shard, and ``lonely`` holds locally unique
    ones. Only the latter need their positions and sizes.
    """
    digests = _hash_spans(content, starts, ends)
    prefixes = digests.view(">u8")[::2].astype(np.uint64)
    order = np.argsort(prefixes)
    digests, starts, is_repeated = digests[order], starts[order], is_repeated[order]
    range_ids = ((prefixes[order] >> 32) * range_count >> 32).view(np.int64)
    distinct_ranges = range_ids[change_mask(range_ids)]
    sizes = rule.bytes_to_cut(content, starts[~is_repeated], ends[order][~is_repeated])

    def get_range_offsets(mask: np.ndarray) -> np.ndarray:
        return np.searchsorted(range_ids[mask], np.append(distinct_ranges, range_count))

    def pack_digests(mask: np.ndarray) -> pa.Array:
        buffers = map(
            pa.py_buffer,
            (get_range_offsets(mask) * _DIGEST_DTYPE.itemsize, digests[mask].tobytes()),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(distinct_ranges), [None, *buffers]
        )

    return {
        "range": distinct_ranges,
        "settled": pack_digests(is_repeated),
        "lonely": pack_digests(~is_repeated),
        "places": pa.ListArray.from_arrays(
            get_range_offsets(~is_repeated), starts[~is_repeated]
        ),
        "sizes": pa.ListArray.from_arrays(get_range_offsets(~is_repeated), sizes),
    }


def _merge_runs(runs: pa.Table) -> pa.Table:
    """Return positions and sizes of each shard's locally unique windows found in another shard."""
    repeated_digests, unique_digests = (
        pack_texts(runs[name].combine_chunks())[0].view(_DIGEST_DTYPE)
        for name in ("settled", "lonely")
    )
    merged = np.sort(np.concatenate([repeated_digests, unique_digests]), kind="stable")
    has_duplicate = np.append(merged[1:] == merged[:-1], False)
    is_match = has_duplicate[np.searchsorted(merged, unique_digests)]
    rows = runs["places"].combine_chunks().value_parent_indices().to_numpy()[is_match]
    matches = {
        name: to_list_array(_flatten_to_numpy(runs[name])[is_match], rows, len(runs))
        for name in ("places", "sizes")
    }
    return pa.table({"shard": runs["shard"], **matches}).take(np.unique(rows))


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _windows_to_document_spans(
    length: int, layout: pa.Table, matches: pa.Table
) -> pa.Table:
    """Convert one shard's repeated windows to byte spans in their source documents."""
    layout = layout.sort_by("at")
    local_spans = matches.select(["start", "end"]).drop_null()
    cross_shard_starts = _flatten_to_numpy(matches["places"])
    starts = np.append(local_spans["start"].to_numpy(), cross_shard_starts)
    ends = np.append(
        local_spans["end"].to_numpy(),
        cross_shard_starts + _flatten_to_numpy(matches["sizes"]),
    )
    order = np.argsort(starts)
    offsets, first_indices, copy_counts = np.unique(
        layout["at"], return_index=True, return_counts=True
    )
    rows, starts, ends = _merge_shard_spans(offsets, starts[order], ends[order])

    regions = layout.take(concat_ranges(first_indices[rows], copy_counts[rows]))
    starts = np.repeat(starts, copy_counts[rows])
    ends = np.repeat(ends, copy_counts[rows])
    shifts = regions["offset"].to_numpy() - regions["at"].to_numpy()
    return (
        regions.select([*DOC_KEY, "listed"])
        .append_column("start", pa.array(starts + shifts, pa.int32()))
        .append_column("end", pa.array(ends + shifts, pa.int32()))
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _bind_text_bytes(text: Column, func: Callable[[Column], Column]) -> Column:
    """Pass the text's bytes to ``func`` as a lambda variable so Spark avoids a copy per span."""
    return transform(array(text.cast("binary")), func)[0]


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the byte spans from ``content`` and concatenate the remainder into a string."""
    parts = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(content)),
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "")


def _align_to_char_boundaries(content: Column, spans: Column) -> Column:
    """Shrink byte spans to cover only complete UTF-8 characters."""

    def find_boundary(offset: Column, step: int) -> Column:
        def is_char_start(position: Column) -> Column:
            byte = substring(content, position + 1, 1)
            return ~byte.between(lit(b"\x80"), lit(b"\xbf"))

        return coalesce(
            get(F.filter(sequence(offset, offset + 3 * step), is_char_start), 0), offset
        )

    def align_span(span: Column) -> Column:
        return struct(
            find_boundary(span.start, 1).alias("start"),
            find_boundary(span.end, -1).alias("end"),
        )

    return F.filter(transform(spans, align_span), lambda span: span.start < span.end)
