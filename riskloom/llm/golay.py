"""Generate fuzzy join keys for 64-bit fingerprints using the perfect binary Golay code.

The 4,096 codewords partition the 23-bit words into Hamming spheres of radius three. A segment maps
to the indices of the spheres containing it or any word one bit away: one index in the interior of
a sphere, six on its boundary. Two segments within Hamming distance two always share an index, that
of a word halfway between them.

A fingerprint is split into three segments. By the pigeonhole principle, three differing bits leave

- one segment identical, with at most two differences in the next (cyclically), or
- one difference in every segment, and therefore one identical half in each.

The first case is covered by keys combining a full segment with the next segment's indices, the
second by keys combining three halves. This yields at most 26 keys of at least 30 bits, compared
with 16-bit keys from a plain four-way split.
"""

from functools import cache
from itertools import combinations, product

import numpy as np

from riskloom.llm.arrays import change_mask

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS = 23, 11
# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HALF_BITS, _INDEX_BITS, _TABLE_SHIFT = 11, 12, 40


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the codeword nearest to each 23-bit word."""
    return (words ^ _build_syndrome_table()[_syndromes(words)]) >> _CHECK_BITS


def decode_neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each word's one-bit neighbours into distinct (word position, codeword index) pairs."""
    indices = np.sort(
        decode(words[:, None] ^ (1 << np.arange(_LENGTH))), axis=1
    ).ravel()
    positions = np.repeat(np.arange(len(words)), _LENGTH)
    distinct_mask = change_mask(positions, indices)
    return positions[distinct_mask], indices[distinct_mask]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (input positions, keys). Fingerprints within ``MAX_DISTANCE`` bits share a key."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    tables = []
    for exact_segment, fuzzy_segment in zip(
        segments, segments[1:] + segments[:1], strict=True
    ):
        positions, indices = decode_neighbours(fuzzy_segment)
        tables.append((positions, exact_segment[positions] << _INDEX_BITS | indices))
    for first, second, third in product(
        *(np.divmod(bits, 1 << _HALF_BITS) for bits in segments)
    ):
        packed_halves = (first << _HALF_BITS | second) << _HALF_BITS | third
        tables.append((np.arange(len(fingerprints)), packed_halves))
    return (
        np.concatenate([positions for positions, _ in tables]),
        np.concatenate(
            [
                keys | table_id << _TABLE_SHIFT
                for table_id, (_, keys) in enumerate(tables)
            ]
        ),
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(_LENGTH - _CHECK_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Build the lookup table from syndrome to error pattern.

    The code is perfect, so each syndrome maps to exactly one pattern of up to three bit errors.
    """
    bits = [1 << position for position in range(_LENGTH)]
    error_patterns = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bits, weight)]
    )
    return error_patterns[np.argsort(_syndromes(error_patterns))]
