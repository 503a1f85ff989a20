"""Hashes of the words, shingles and byte windows of one text, as numpy arrays.

All functions take a text's UTF-8 bytes and return 64-bit hashes that depend
only on content, so equal content gets equal hashes in every task.  A range's
hash comes from running sums of ``value(byte) * base ** position``, so any
range costs one subtraction and one multiplication.
"""

from __future__ import annotations

import numpy as np

_random = np.random.Generator(np.random.PCG64(20_011))
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
LOWERED_VALUES = BYTE_VALUES.copy()
LOWERED_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
_WORD_WEIGHTS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 2 * len(_powers["up"]), 65_536)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """Hashes of byte ranges of one text."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return mixed((self._sums[width:] - self._sums[:n]) * self._down[:n])


def as_bytes(text: bytes | str | None) -> np.ndarray:
    if isinstance(text, str):
        text = text.encode("utf-8", "surrogatepass")
    return np.frombuffer(text or b"", np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs free of blanks, tabs and line breaks."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    turns = np.diff(inside)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def shingle_set(text: bytes | str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` lower-cased words.

    A text of fewer words is one shingle; a text without words has none.
    """
    data = as_bytes(text)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = RangeHasher(data, LOWERED_VALUES).ranges(starts, ends)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : len(total) + k] * _WORD_WEIGHTS[k]
    return np.unique(mixed(total))
