"""Hashes of word shingles, for many texts at once in numpy."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all others (a 64-bit finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking number for each byte; capitals A to Z count as small letters.
_BYTE = _mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE[65:91] = _BYTE[97:123]


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """The 64-bit hash of every word of each text, A to Z as a to z.

    A word's hash is a polynomial in its bytes, taken as the difference of two running
    sums over all texts, so no word is ever cut out on its own.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)  # every text ends in a space
    if not len(data):
        return []
    power = np.cumprod(np.full(len(data), _BASE))
    sums = np.cumsum(_BYTE[data] * power)
    back = np.cumprod(np.full(len(data), _INVERSE))
    space = _SPACE[data]
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    if not space[0]:
        starts = np.concatenate([[0], starts])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = _mixed((sums[ends - 1] - before) * back[starts])  # wherever the word stands
    edges = np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))
    return [hashes[a:b] for a, b in zip(edges[:-1], edges[1:])]


def shingle_sets(texts: list[str | None], words: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has one shingle, all of them; a text without words has none.
    """
    sets = []
    for w in word_hashes(texts):
        n = max(len(w) - words + 1, min(len(w), 1))
        rolled = np.zeros(n, np.uint64)
        for k in range(min(words, len(w))):
            rolled = rolled * _STEP + w[k:k + n]
        rolled = np.sort(_mixed(rolled + np.uint64(min(words, len(w)))))
        sets.append(rolled[np.concatenate([[True], rolled[1:] != rolled[:-1]])] if n else rolled)
    return sets
