"""Byte-level pre-tokenizer, implemented as a deterministic transducer with a parallel prefix scan.

The pre-tokenizer splits text into pieces that are tokenized independently: English contractions;
runs of letters, digits or other symbols, each with an optional leading space; and whitespace. The
transducer has nine states. Each transition emits flags for whether to split before the current
character and before the previous one.

Text is divided into fixed-size chunks. Each chunk yields a map from every possible entry state to
its exit state. Map composition is associative, so a prefix scan finds the actual entry states in
O(log n) steps, after which all chunks are processed in parallel.
"""

import sys
from enum import IntEnum
from functools import cache
from itertools import batched, chain

import numpy as np
from tokenizers import Regex, normalizers

CHUNK_CHARACTERS = 64

# Only the character classes needed for splitting: S covers the s, t, m and d that end a
# contraction, R the r and v of 're and 've, and L the l of 'll.
Kind = IntEnum("Kind", "SIGN LETTER DIGIT SPACE BLANK QUOTE S R E L", start=0)
State = IntEnum(
    "State", "START LETTERS DIGITS SIGNS BLANK SPACE QUOTE NEEDS_E NEEDS_L", start=0
)

_UNICODE_KINDS = {Kind.LETTER: r"\p{L}", Kind.DIGIT: r"\p{N}", Kind.SPACE: r"\s"}
_ASCII_KINDS = {
    Kind.BLANK: " ",
    Kind.QUOTE: "'",
    Kind.S: "stmd",
    Kind.R: "rv",
    Kind.E: "e",
    Kind.L: "l",
}
_INITIAL_STATE_BY_KIND = {
    Kind.SIGN: State.SIGNS,
    Kind.DIGIT: State.DIGITS,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.QUOTE: State.QUOTE,
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, Kind.S): State.START,
    (State.QUOTE, Kind.R): State.NEEDS_E,
    (State.QUOTE, Kind.L): State.NEEDS_L,
    (State.NEEDS_E, Kind.E): State.START,
    (State.NEEDS_L, Kind.L): State.START,
}
_CUT_HERE, _CUT_BEFORE = 1, 2


@cache
def character_kinds() -> np.ndarray:
    """Build a code point to ``Kind`` lookup table from the tokenizer library's Unicode tables."""
    kinds = np.full(sys.maxunicode + 1, Kind.SIGN, np.uint8)
    code_points = chain(range(0xD800), range(0xE000, sys.maxunicode + 1))
    blocks = ["".join(map(chr, block)) for block in batched(code_points, 1 << 12)]
    for kind, pattern in _UNICODE_KINDS.items():
        keep_matching = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str
        kinds[_code_points("".join(map(keep_matching, blocks)))] = kind
    for kind, characters in _ASCII_KINDS.items():
        kinds[_code_points(characters)] = kind
    return kinds


def find_piece_starts(
    content: np.ndarray, text_starts: np.ndarray, kinds: np.ndarray
) -> np.ndarray:
    """Return the starting byte offset of each piece in a buffer of concatenated UTF-8 texts."""
    character_starts = np.flatnonzero(content & 0xC0 != 0x80)
    num_chars = len(character_starts)
    symbols = np.zeros((num_chars // CHUNK_CHARACTERS + 1) * CHUNK_CHARACTERS, np.uint8)
    symbols[:num_chars] = kinds.take(_code_points(content.tobytes().decode()))
    symbols[
        np.append(np.searchsorted(character_starts, text_starts), num_chars)
    ] += len(Kind)
    split_flags = _run_transducer(symbols)
    return character_starts[
        (
            split_flags[:num_chars] & _CUT_HERE
            | split_flags[1 : num_chars + 1] & _CUT_BEFORE
        )
        != 0
    ]


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose the state maps of rows 0 to i, in order, for every row i (Hillis-Steele scan)."""
    state_maps, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


def _run_transducer(symbols: np.ndarray) -> np.ndarray:
    """Return the split flags emitted for each input symbol."""
    next_states, outputs = _build_transition_tables()
    steps = np.ascontiguousarray(symbols.reshape(-1, CHUNK_CHARACTERS).T) * np.uint8(
        len(State)
    )
    state_maps = np.arange(len(State), dtype=np.uint8)[:, None]
    for step in steps:
        state_maps = next_states.take(step + state_maps)
    states = np.append(
        np.uint8(State.START), compose_prefixes(state_maps.T)[:-1, State.START]
    )
    for step in steps:
        step += states
        states = next_states.take(step)
    return outputs.take(steps).T.ravel()


@cache
def _build_transition_tables() -> np.ndarray:
    """Build the next-state and output tables, indexed by symbol and state.

    Symbols in the second half of the alphabet mark the start of a new text.
    """
    mid_text_transitions = [
        _transition(state, kind) for kind in Kind for state in State
    ]
    start_transitions = [_transition(State.START, kind) for kind in Kind for _ in State]
    return np.array(mid_text_transitions + start_transitions, np.uint8).T.copy()


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    initial_state = _INITIAL_STATE_BY_KIND.get(kind, State.LETTERS)
    continuation_state = State.SIGNS if initial_state == State.QUOTE else initial_state
    if (state, kind) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, kind], 0
    if state in (State.NEEDS_E, State.NEEDS_L):
        next_state, split_flags = _transition(State.LETTERS, kind)
        return next_state, split_flags | _CUT_BEFORE
    if state == State.QUOTE:
        return _transition(State.SIGNS, kind)
    if state in (State.BLANK, State.SPACE) and initial_state in (
        State.BLANK,
        State.SPACE,
    ):
        return initial_state, 0
    # Split off the last character of a whitespace run: a space prefixes the next piece, and any
    # other whitespace character becomes its own piece.
    if state == State.BLANK:
        return continuation_state, _CUT_BEFORE
    if state == State.SPACE:
        return initial_state, _CUT_BEFORE | _CUT_HERE
    return (state, 0) if state == continuation_state else (initial_state, _CUT_HERE)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
