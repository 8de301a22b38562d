"""Vectorised 64-bit hashes of words, windows and byte strings inside one text."""

from __future__ import annotations

import numpy as np

U = np.uint64
BASE = U(0x9E3779B97F4A7C15)
INVERSE = U(pow(int(BASE), -1, 1 << 64))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_POWERS: list[np.ndarray] = [np.ones(1, U), np.ones(1, U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, 1 << 16)
        for k, base in enumerate((BASE, INVERSE)):
            grown = np.full(size, base, U)
            grown[0] = 1
            _POWERS[k] = np.cumprod(grown, dtype=U)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> U(31))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(29))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(32))


class Prefix:
    """Polynomial hashes of all substrings of ``data``, after one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        forth, self._back = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U)
        np.cumsum((data.astype(U) + U(1)) * forth[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start] + (end - start).astype(U))

    def windows(self, size: int) -> np.ndarray:
        """One hash for every start of a window of ``size`` items."""
        n = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:n]) * self._back[:n])


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word; words are separated by blanks and the control characters 9 to 13."""
    codes = np.frombuffer(data, np.uint8)
    gap = np.ones(len(codes) + 2, bool)
    gap[1:-1] = _GAP[codes]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return Prefix(codes).of(edges[::2], edges[1::2]) if len(edges) else np.zeros(0, U)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, ignoring the case of A to Z.

    A shorter text has one shingle, its whole word sequence; a null text or one without words has none.
    """
    found = word_hashes((text or "").encode("utf-8", "surrogatepass").translate(LOWER))
    if not len(found):
        return found
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, U)
    for k in range(size):
        mixed = mix(mixed * BASE + found[k: len(found) - size + 1 + k])
    return np.unique(mixed)
