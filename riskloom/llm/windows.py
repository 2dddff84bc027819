"""Minimum match length for duplicate text detection, measured in bytes or words."""

from typing import NamedTuple

import numpy as np

_SPACE_BYTE = 0x20
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class WindowRule(NamedTuple):
    """Define a window as the shortest substring at an offset with ``length`` bytes or ``words`` words.

    A word includes its trailing space, so a window's end depends only on its own bytes. Windows
    are therefore prefix-free, and identical windows are adjacent in a suffix array.
    """

    length: int
    words: int | None = None

    @property
    def shortest(self) -> int:
        """The minimum window size in bytes."""
        return min(self.length, 2 * self.words) if self.words else self.length

    @property
    def halved(self) -> "WindowRule":
        """The rule with both limits halved. Every full window contains at least one halved window."""
        return WindowRule((self.length + 1) // 2, self.words and (self.words + 1) // 2)

    @property
    def ending(self) -> bytes:
        """The suffix appended to each text: a space to terminate the last word if ``words`` is set."""
        return b" " if self.words else b""

    def folded(self, text: bytes) -> bytes:
        """Normalize ASCII whitespace to spaces if ``words`` is set."""
        return text.translate(_WHITESPACE_TO_SPACE) if self.words else text

    def prepared(self, text: bytes) -> bytes:
        """Normalize and terminate a complete text for window comparison."""
        return self.folded(text) + self.ending

    def ends(self, content: np.ndarray) -> np.ndarray:
        """Return ascending window end offsets, one per byte of prepared text. They may exceed its length."""
        ends = np.arange(self.length, len(content) + self.length)
        if self.words:
            is_space = content == _SPACE_BYTE
            word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
            last_word_ends = word_ends[self.words - 1 :]
            ends_by_words = np.repeat(
                last_word_ends + 1, np.diff(word_ends, prepend=0)[: len(last_word_ends)]
            )
            ends[: len(ends_by_words)] = np.minimum(
                ends[: len(ends_by_words)], ends_by_words
            )
        return ends

    def bytes_to_cut(
        self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the bytes to remove per window. If ``words`` is set, keep a trailing space as a separator."""
        return ends - starts - (bool(self.words) & (content[ends - 1] == _SPACE_BYTE))
