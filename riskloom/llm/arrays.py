"""Vectorized tokenization, rolling hashes and run detection over batches of text."""

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

# Words are runs of ASCII digits, ASCII letters and non-ASCII bytes. Only A-Z are lowercased.
WORD_BYTE_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)

# Any odd multiplier is invertible modulo 2**64. This one is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_WORD_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row boundary ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


class SpanHasher:
    """Compute the polynomial hash of any span of a sequence in constant time.

    Equal spans have equal hashes regardless of position. Collisions are possible, so matching
    hashes do not guarantee equal spans.
    """

    def __init__(self, values: np.ndarray):
        size = 1 << len(values).bit_length()
        self._inverses = _powers(_HASH_BASE_INVERSE, size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, size)[: len(values)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )

    def up_to(self, ends: np.ndarray) -> np.ndarray:
        """Hash the span ``[i, ends[i])`` for each index ``i``."""
        differences = self._sums[ends] - self._sums[: len(ends)]
        return _mix_hashes(differences * self._inverses[: len(ends)])

    def sliding(self, length: int) -> np.ndarray:
        """Hash every sliding window of the given length, ordered by start position."""
        differences = self._sums[length:] - self._sums[:-length]
        return _mix_hashes(differences * self._inverses[: len(differences)])


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties.

    Hashes are compared by their upper 32 bits. Selection depends only on the window's content,
    so equal windows select the same relative position.
    """
    minima, span = _pack_hash_positions(hashes), 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).view(np.int64)


def variable_sliding_argmin(hashes: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Compute :func:`sliding_argmin` with per-window widths, clipped to the end of the array."""
    widths = np.minimum(widths, np.arange(len(hashes), 0, -1))
    minima, span = _pack_hash_positions(hashes), 1
    result = minima.copy()
    min_width = widths.min(initial=len(hashes))
    max_width = widths.max(initial=0)
    while 2 * span <= max_width:
        minima = np.minimum(minima[:-span], minima[span:])
        span = 2 * span
        if 2 * span > min_width:
            starts = np.flatnonzero((widths >= span) & (widths < 2 * span))
            result[starts] = np.minimum(
                minima[starts], minima[starts + widths[starts] - span]
            )
    return (result & _POSITION_MASK).view(np.int64)


class TokenizedTexts:
    """Word tokens for a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        content, offsets = pack_texts(texts)
        # Append a space to each text so that words do not merge across text boundaries.
        self._content = (
            np.insert(content, offsets[1:], 0x20).tobytes().translate(WORD_BYTE_TABLE)
        )
        self._bytes = np.frombuffer(self._content, np.uint8)
        self.starts, self.ends = find_true_runs(self._bytes != 0x20)
        self.offsets = np.searchsorted(self.starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.offsets)
        self.owners = offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.stem_hashes(len(self._bytes))[0]

    def stem_hashes(self, *lengths: int) -> np.ndarray:
        """Hash each word's prefix, returning one row of hashes per prefix length in bytes."""
        hashes = np.zeros((len(lengths), len(self.starts)), np.uint64)
        for first_word in range(0, len(self.starts), _WORD_BATCH_SIZE):
            batch = slice(first_word, first_word + _WORD_BATCH_SIZE)
            offset = self.starts[first_word]
            starts = self.starts[batch] - offset
            ends = self.ends[batch] - offset
            hasher = SpanHasher(self._bytes[offset : offset + ends[-1]])
            for row, length in enumerate(lengths):
                hashes[row, batch] = hasher.between(
                    starts, np.minimum(ends, starts + length)
                )
        return hashes

    def spelled(self, start: int, end: int) -> bytes:
        """Join the words in ``[start, end)`` with single spaces."""
        if start >= end:
            return b""
        return b" ".join(self._content[self.starts[start] : self.ends[end - 1]].split())


def _pack_hash_positions(hashes: np.ndarray) -> np.ndarray:
    return hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)


@lru_cache(maxsize=12)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing in place so that each output bit depends on all input bits."""
    hashes ^= hashes >> 32
    hashes *= _HASH_BASE
    hashes ^= hashes >> 29
    return hashes
