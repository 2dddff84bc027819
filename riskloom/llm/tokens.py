"""Exact token counts from a byte-level BPE tokenizer compiled into finite-state transducers.

``splitter`` pre-tokenizes text into pieces using a prefix scan over chunks, and ``merges`` counts
the tokens in each distinct piece. Tokens are never materialized, and no shuffle is required.
"""

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length
from pyspark.sql.types import LongType

from riskloom.llm.arrays import pack_texts
from riskloom.llm.corpus import text_or_empty
from riskloom.llm.merges import MergeTransducer, Vocabulary
from riskloom.llm.splitter import character_kinds, find_piece_starts
from riskloom.llm.workers import SLICE_BYTES, Columns, map_batches, slice_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pieces are deduplicated within each batch of this size before their tokens are counted.
_TOKENIZE_BATCH_BYTES = 1 << 23

# Cache the transducer per worker so compiled transitions are reused across tasks.
_get_transducer = lru_cache(maxsize=1)(MergeTransducer)


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path | None = None
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    Counts match the ``tokenizers`` library without added special tokens; a special token that
    appears in the text counts as one token. ``tokenizer_file`` is read on the driver and defaults
    to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Null and empty texts count as zero, and invalid UTF-8 is tokenized as replacement characters.
    Null ids and duplicate rows are preserved. Other columns are ignored.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tables = docs.sparkSession.sparkContext.broadcast(
        (Vocabulary.load(path), character_kinds())
    )
    texts = docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    schema = texts.drop("text").schema.add("n_tokens", LongType())
    return map_batches(texts, partial(_count_tokens_in_batches, tables), schema)


def count_text_tokens(
    texts: pa.Array, transducer: MergeTransducer, kinds: np.ndarray
) -> np.ndarray:
    """Return the token count of each text. ``texts`` must not contain nulls."""
    segments, segment_offsets = _split_on_special_tokens(texts, transducer.specials)
    content, offsets = pack_texts(segments)
    piece_starts, bytes_processed = [], 0
    for batch in slice_batches([pa.record_batch({"text": segments})], SLICE_BYTES):
        batch_content, batch_offsets = pack_texts(batch["text"])
        piece_starts.append(
            find_piece_starts(batch_content, batch_offsets, kinds) + bytes_processed
        )
        bytes_processed += len(batch_content)
    piece_offsets = np.concatenate([*piece_starts, [bytes_processed]])
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(content)]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(piece_offsets) - 1, buffers
    ).dictionary_encode()
    counts = np.array(
        transducer.count(pieces.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    cumulative_counts = np.append(0, np.cumsum(counts[pieces.indices.to_numpy()]))
    special_counts = np.diff(segment_offsets) - 1
    return (
        np.diff(
            cumulative_counts[np.searchsorted(piece_offsets, offsets[segment_offsets])]
        )
        + special_counts
    )


def _count_tokens_in_batches(
    tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    vocabulary, kinds = tables.value
    transducer = _get_transducer(vocabulary)
    for batch in slice_batches(batches, _TOKENIZE_BATCH_BYTES):
        counts = count_text_tokens(batch["text"], transducer, kinds)
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": counts,
        }


def _split_on_special_tokens(
    texts: pa.Array, special_tokens: tuple[str, ...]
) -> tuple[pa.Array, np.ndarray]:
    """Split on special tokens, returning the flattened segments and per-text offsets into them."""
    longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
    pattern = re.compile("|".join(longest_first).encode() or b"(?!)")
    segments = [
        pattern.split(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    segment_lists = pa.array(segments, pa.list_(pa.large_binary()))
    return segment_lists.flatten(), segment_lists.offsets.to_numpy()
