"""Hashes of words and of all windows of a text, computed for a run of documents at once.

A string's hash is a polynomial over random 64-bit values of its bytes,
modulo 2^64. With running sums, the hash of any stretch costs one subtraction
and one multiplication, so all windows of a text take one pass of numpy,
whatever their length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from hearth.llm.rows import SPACES

_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
#: Other values, for a second hash that is independent of the first.
_OTHERS = np.random.default_rng(8).integers(1, 1 << 63, 256, np.uint64)
#: The same values with A-Z read as a-z.
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is as good as random."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for texts of up to ``size``."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, _INVERSE))


def _up(n: int) -> int:
    """The next power of two, so that few tables of powers are made."""
    return 1 << max(n - 1, 1).bit_length()


def stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair of ends."""
    power, inverse = _powers(_up(len(values)))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """The hash of each window of ``size`` values."""
    power, inverse = _powers(_up(len(values)))
    n = max(len(values) - size + 1, 0)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size])[:n] * inverse[:n]) if n else np.zeros(0, np.uint64)


def byte_values(data: np.ndarray, second: bool = False) -> np.ndarray:
    """The random values of bytes, as ``windows`` and ``stretches`` take them."""
    return (_OTHERS if second else _BYTES)[data]


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of bytes, the start and end of each word there, and the number of words up to each text.

    The last array has an entry more than there are texts: those of text ``i``
    are the words from entry ``i`` to entry ``i + 1``.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[data]
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return data, starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, run: int = 1 << 17) -> np.ndarray:
    """The hash of each word, some at a time, as hashing takes many times the text's size."""
    values, found = _LOWER if lower else _BYTES, [np.zeros(0, np.uint64)]
    for i in range(0, len(starts), run):
        first, start, end = starts[i], starts[i : i + run], ends[i : i + run]
        found.append(stretches(values[data[first : end[-1]]], start - first, end - first))
    return np.concatenate(found)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
