"""Hashes of the word windows of a text, and an anchor for each window."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words of the grams among which a window's anchor is chosen.
GRAM = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(29))


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive hashes."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * FACTOR + hashes[i:i + len(total)]
    return _mixed(total)


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive numbers."""
    have = 1
    while 2 * have <= size:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[:len(x) - (size - have)], x[size - have:])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text; none for null."""
    words = (text or "").encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def anchors(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor of the windows of ``size`` words, with the first window that has it.

    A window's anchor is its gram of least hash, the rightmost of equal ones,
    so equal windows have equal anchors in the same place.  Consecutive windows
    mostly share theirs.
    """
    gram = min(GRAM, size)
    if len(hashes) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = _rolling(hashes, gram)
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    keyed = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64))
    places = low - (_sliding_min(keyed, size - gram + 1) & low)
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    return grams[places[first].astype(np.int64)], first


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` words."""
    return _rolling(hashes, size)
