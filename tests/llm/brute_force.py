"""Brute-force reference implementations of the operators, written from their definitions."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import combinations
from operator import add, mul

from xxhash import xxh64_intdigest


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def simhash(text: str | None) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(
    fingerprints: Collection[int], max_distance: int = 3
) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def near_duplicates(docs: Sequence[tuple]) -> list[tuple]:
    """Return (id, unsigned fingerprint, minimum id in its group) for each document."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    groups = hamming_groups({value for _, value in fingerprints})

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (i for i, v in fingerprints if v in groups[value] and i is not None),
            default=None,
        )

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


def repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    contents = [(text or "").encode() for text in texts]
    windows = [
        [content[i : i + length] for i in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for content, doc_windows in zip(contents, windows, strict=True):
        mask = bytearray(len(content))
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            mask[start : start + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def repeated_word_spans(
    texts: Sequence[str | None], length: int, num_words: int, whole_words: bool = False
) -> list[list[tuple[int, int]]]:
    """Find repeated spans in each text.

    A window ends after ``length`` bytes, or at the space following ``num_words`` words.
    """
    start_pattern = rb"(?<![^ ])(?! )" if whole_words else b""
    window_pattern = re.compile(
        rb"%b(?:(?: *+[^ ]++ ){%d}|.{%d})" % (start_pattern, num_words, length)
    )
    contents = [re.sub(rb"\s", b" ", (text or "").encode()) + b" " for text in texts]
    windows = [
        [
            match
            for i in range(len(content))
            if (match := window_pattern.match(content, i, i + length))
        ]
        for content in contents
    ]
    counts = Counter(match[0] for doc_windows in windows for match in doc_windows)
    spans = []
    for content, doc_windows in zip(contents, windows, strict=True):
        mask = bytearray(len(content))
        for match in (match for match in doc_windows if counts[match[0]] > 1):
            size = len(match[0].removesuffix(b" "))
            mask[match.start() : match.start() + size] = b"x" * size
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def kept_bytes(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)


def benchmark_hits(
    texts: Sequence[str | None], items: Sequence[tuple], ngram_size: int
) -> list[tuple]:
    """Return (word count, contaminated word count, matching item ids) for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for i in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index[tuple(tokens[i : i + ngram_size])].add(item_id)
    results = []
    for tokens in map(words, texts):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for i in range(len(tokens) - length + 1):
                if matched_ids := ngram_index.get(tuple(tokens[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    item_ids |= matched_ids - {None}
        results.append((len(tokens), len(hit_positions), tuple(sorted(item_ids))))
    return results


def neighbours(
    queries: Sequence[tuple], candidates: Sequence[tuple], k: int
) -> list[tuple]:
    def filter_valid_vectors(rows: Sequence[tuple]) -> list[tuple]:
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector and any(vector)
            if all(value is not None and math.isfinite(value) for value in vector)
        ]

    results = []
    valid_candidates = filter_valid_vectors(candidates)
    for query_id, query in set(filter_valid_vectors(queries)):
        scored = sorted(
            (-reduce(add, map(mul, query, vector)), vec_id)
            for vec_id, vector in valid_candidates
            if vec_id != query_id and len(vector) == len(query)
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return results
