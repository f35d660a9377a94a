"""Word shingles of a text as 64-bit hashes, computed on whole arrays.

Words are maximal runs of bytes other than the space and the control
characters 9 to 13, after lower-casing A-Z. A text's shingle set holds the
distinct runs of ``size`` words; a text of fewer words has its whole word
sequence as the only shingle, and a text without words has an empty set.
Two different shingles share a hash with a chance of about 2 ** -64.
"""

from __future__ import annotations

import numpy as np

_FOLD = bytes(32 if c == 32 or 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_WORD = 1 << 64


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[32] = 0


class _Powers:
    """Powers of the hash base and of its inverse modulo 2 ** 64."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, _WORD))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_BASE, -size, _WORD))])


_POWERS = _Powers()


def placed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The byte offset and a 64-bit hash of each word of a text in UTF-8."""
    data = np.frombuffer(data.translate(_FOLD), dtype=np.uint8)
    in_word = data != 32
    starts = np.flatnonzero(in_word & ~np.concatenate([[False], in_word[:-1]])) if len(data) else np.zeros(0, int)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    _POWERS.reach(len(data))
    sums = np.add.reduceat(_BYTE_VALUES[data] * _POWERS.up[:len(data)], starts)
    return starts, mix(sums * _POWERS.down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    return placed_words((text or "").encode("utf-8", "surrogatepass"))[1]


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """The text's shingle set as a sorted array of distinct hashes."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    rolled = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        rolled = rolled * _STEP + words[i:len(words) - width + 1 + i]
    return np.unique(mix(rolled))
