"""Compile byte-pair encoding (BPE) merges into a deterministic transducer that counts tokens.

A token sequence is the encoding of its bytes if and only if every adjacent pair is unchanged when
encoded in isolation (Berglund and van der Merwe, 2023). Each prefix of a pre-tokenized piece
therefore has exactly one such sequence, which extends that of a shorter prefix by one token.

A state lists the candidate partial tokens, each with the bytes read so far, the previous token and
the pending token count. A transition consumes one byte and emits the count common to all
candidates. There are far more states than any text visits, so transitions are compiled lazily on
first use.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

# The transition cache is cleared when it reaches this many entries (about 120 MB).
MAX_TRANSITIONS = 650_000

# The byte-level alphabet maps these bytes to themselves, and the others to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(code_point): byte
    for code_point, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}), 0x100)
}
_NO_MERGE_RANK = 1 << 30

Opening = tuple[bytes, bytes, int]


@dataclass(frozen=True)
class Vocabulary:
    """The merges of a byte-level BPE tokenizer in rank order, and its special tokens."""

    merges: tuple[tuple[bytes, bytes], ...]
    specials: tuple[str, ...] = ()

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, rejecting options that would give incorrect counts."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        added_tokens = tokenizer["added_tokens"]
        unsupported_options = [
            tokenizer["normalizer"],
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(model.get, ("dropout", "ignore_merges")),
            *map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")),
            *(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = tuple(
            tuple(bytes(map(_CHAR_TO_BYTE.get, part)) for part in pair)
            for pair in pairs
        )
        return cls(merges, tuple(token["content"] for token in added_tokens))


class MergeTransducer:
    """Count BPE tokens in pre-tokenized pieces with one table lookup per byte."""

    def __init__(self, vocabulary: Vocabulary, max_transitions: int = MAX_TRANSITIONS):
        self.specials = vocabulary.specials
        self._max_transitions = max_transitions
        self._merge_ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        # Map each token the encoder can produce to its merge: (rank, left, right).
        self._tokens = {bytes([byte]): (-1, b"", b"") for byte in range(256)}
        for rank, (left, right) in enumerate(vocabulary.merges):
            if {left, right} <= self._tokens.keys() and self._stay_apart(
                left, right, rank
            ):
                self._tokens[left + right] = (rank, left, right)
        self._beginnings = {
            token[:end] for token in self._tokens for end in range(1, len(token))
        }
        # Intern byte strings so that states share one copy of each.
        self._spellings = {
            prefix: prefix for prefix in (*self._tokens, *self._beginnings)
        }
        self._forget()

    def count(self, pieces: Iterable[bytes]) -> list[int]:
        """Return the token count of each piece."""
        counts = []
        for piece in pieces:
            state = total = 0
            for byte in piece:
                transition = self._table.get(state | byte) or self._compile(state, byte)
                state = transition & ~0xFFFF
                total += transition & 0xFFFF
            counts.append(total + self._states[state >> 16][-1])
        return counts

    def _compile(self, state: int, byte: int) -> int:
        """Compile and cache a transition: target in the high bits, emitted count in the low 16."""
        state_fields = self._states[state >> 16]
        if len(self._table) >= self._max_transitions:
            self._forget()
            state = self._number(state_fields)
        candidates: list[Opening] = []
        for prefix, prev_token, pending in zip(
            state_fields[::3], state_fields[1::3], state_fields[2::3], strict=True
        ):
            prefix = self._spellings.get(prefix + byte.to_bytes())
            if prefix in self._beginnings:
                candidates.append((prefix, prev_token, pending))
            if prefix in self._tokens and (
                not prev_token or self._stay_apart(prev_token, prefix)
            ):
                completed = (b"", prefix, pending + 1)
        candidates.append(completed)
        emitted = min(pending for _, _, pending in candidates)
        target_fields = tuple(
            field
            for prefix, prev_token, pending in candidates
            for field in (prefix, prev_token, pending - emitted)
        )
        transition = self._table[state | byte] = self._number(target_fields) | emitted
        return transition

    def _number(self, state_fields: tuple) -> int:
        if state_fields not in self._numbers:
            self._numbers[state_fields] = len(self._states) << 16
            self._states.append(state_fields)
        return self._numbers[state_fields]

    def _forget(self) -> None:
        self._table, self._numbers, self._states = {}, {}, []
        self._number((b"", b"", 0))

    def _stay_apart(
        self, left: bytes, right: bytes, rank_limit: int = _NO_MERGE_RANK
    ) -> bool:
        """Return whether no merge ranked before ``rank_limit`` crosses the token boundary.

        Undoes both tokens' merges in reverse order to check every pair that was ever adjacent
        across the boundary. Ties in rank are resolved leftmost first.
        """
        while self._merge_ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_tail = self._tokens[left]
            right_rank, right_head, _ = self._tokens[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False
