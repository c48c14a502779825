"""64-bit hashes of all words of a text, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 2**64)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_ODD), _powers(_INVERSE)
_DOWN_FAR = _powers(pow(_INVERSE, _BLOCK, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def _words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word."""
    space = np.ones(len(raw) + 2, bool)
    space[1:-1] = _IS_SPACE[raw]
    edge = np.flatnonzero(space[1:] != space[:-1])
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.empty(0, np.uint64), start
    value = _BYTE[raw]
    for far, at in enumerate(range(0, len(raw), _BLOCK)):
        part = value[at:at + _BLOCK]
        part *= _UP[:len(part)]
        if far:
            part *= np.uint64(pow(_ODD, at, 2**64))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.add.accumulate(value, out=total[1:])
    return mix((total[end] - total[start]) * _DOWN[start % _BLOCK] * _DOWN_FAR[start // _BLOCK]), start


def _lowered(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of each word (A-Z lower-cased, split at ASCII white space), in text order; empty for null."""
    return _words(_lowered(text))[0]


def words_by_line(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and the number of its line, from 0."""
    raw = _lowered(text)
    words, start = _words(raw)
    return words, np.searchsorted(np.flatnonzero(raw == 10), start)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``width``-word shingles; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(_ODD) + words[i:i + len(total)] + np.uint64(width))
    return np.unique(total)
