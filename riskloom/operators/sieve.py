"""Pre-filter the large side of a join with a Bloom filter, before it is shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from riskloom.operators.joins import BROADCAST_BYTES

# Each 64-bit word is broadcast with its index, for 16 bytes in total.
MAX_WORDS = BROADCAST_BYTES // 16
_KEYS_PER_WORD = 4


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys occur in ``keys_df`` (null-safe), plus some false positives.

    Uses a broadcast Bloom filter of bounded size. The false positive rate is about 1%, and rises
    once the filter reaches its size limit. ``keys_df`` is read twice, and its key columns must
    have the same types as those of ``df``.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({hash_sql}, {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
