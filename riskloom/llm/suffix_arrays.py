"""Suffix array and longest common prefix (LCP) array construction for a single text shard."""

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import change_mask

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1

_POSITION_BITS = 21
_INITIAL_PREFIX_BYTES = 5
_LANE_BYTES = 64


class SuffixArray(NamedTuple):
    """Suffix start offsets in sorted ``order``; ``tied`` flags ties with the preceding suffix."""

    order: np.ndarray
    tied: np.ndarray


def build_suffix_array(text: np.ndarray, depth: int) -> SuffixArray:
    """Sort the suffixes by at least their first ``depth`` bytes (Larsson and Sadakane, 2007).

    Uses prefix doubling. Suffixes with an equal prefix form a group, ranked by its first index in
    the sort order. Each pass sorts every group by the rank of the suffix following that prefix,
    which doubles the sorted prefix length. Singleton groups are skipped in later passes.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}.")
    order = np.arange(size)
    tied = np.zeros(size, bool)
    ranks = np.zeros(size + 1, np.uint64)
    unsorted = np.arange(size)
    suffixes = np.arange(size)
    # Include the unpadded length so a suffix that ends sorts before one that continues with zeros.
    unpadded_lengths = np.minimum(size - suffixes, _INITIAL_PREFIX_BYTES).view(
        np.uint64
    )
    keys = (
        _uint64_windows(text, 0)[:size] >> 8 * (8 - _INITIAL_PREFIX_BYTES) << 3
        | unpadded_lengths
    )
    prefix_length = _INITIAL_PREFIX_BYTES
    while len(unsorted):
        keys = np.sort(keys << _POSITION_BITS | suffixes.view(np.uint64))
        suffixes = (keys & MAX_SHARD_BYTES).view(np.int64)
        is_group_start = change_mask(keys >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate((unsorted + 1) * is_group_start).view(
            np.uint64
        )
        order[unsorted], tied[unsorted], ranks[suffixes] = (
            suffixes,
            ~is_group_start,
            group_ranks,
        )
        if prefix_length >= depth:
            break
        tied_indices = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        unsorted = unsorted[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = (
            group_ranks[tied_indices] << _POSITION_BITS
            | ranks[suffixes + prefix_length]
        )
        prefix_length *= 2
    return SuffixArray(order, tied)


def build_lcp_array(
    text: np.ndarray, suffix_array: SuffixArray, depth: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``depth`` bytes.

    Follows Kasai et al. (2001): in text order, the LCP drops by at most one byte per suffix, so
    each comparison resumes from there. To vectorize this, the text is split into short lanes that
    advance in lockstep. Tied suffixes are known to share ``depth`` bytes and are skipped.
    """
    size, (order, tied) = len(text), suffix_array
    words = _uint64_windows(text, depth)
    padded_size = -(-size // _LANE_BYTES) * _LANE_BYTES
    predecessors = np.zeros(padded_size, np.int64)
    limits = np.zeros(padded_size, np.int64)
    predecessors[order[1:]] = order[:-1]
    limits[order[1:]] = (
        np.minimum(size - np.maximum(order[1:], order[:-1]), depth) * ~tied[1:]
    )

    lcp = np.zeros(padded_size, np.int64)
    match_lengths = np.zeros(padded_size // _LANE_BYTES, np.int64)
    for step in range(_LANE_BYTES):
        limit = limits[step::_LANE_BYTES].copy()
        predecessor = predecessors[step::_LANE_BYTES].copy()
        match_lengths = np.maximum(match_lengths - 1, 0)
        lanes = np.flatnonzero(match_lengths < limit)
        while len(lanes):
            offsets = match_lengths[lanes]
            differing_bits = (
                words[lanes * _LANE_BYTES + step + offsets]
                ^ words[predecessor[lanes] + offsets]
            )
            match_lengths[lanes] = offsets = offsets + _leading_zero_bytes(
                differing_bits
            )
            lanes = lanes[(differing_bits == 0) & (offsets < limit[lanes])]
        lcp[step::_LANE_BYTES] = match_lengths = np.minimum(match_lengths, limit)
    return np.where(tied, depth, lcp[order])


def _uint64_windows(text: np.ndarray, padding: int) -> np.ndarray:
    """Return the 8-byte window at each offset as a big-endian uint64, zero-padded past the end."""
    padded = np.append(text, np.zeros(padding + 8, np.uint8))
    return np.ndarray(len(text) + padding + 1, ">u8", padded, strides=1).astype(
        np.uint64
    )


def _leading_zero_bytes(words: np.ndarray) -> np.ndarray:
    swapped = words.byteswap()
    return np.bitwise_count(~swapped & (swapped - 1)) >> 3
