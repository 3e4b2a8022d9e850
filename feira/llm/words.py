"""Words of a text and hashes of word sequences, for use inside Python workers.

Texts arrive as UTF-8 bytes. `bytes.split()` cuts at exactly the six ASCII
whitespace characters (space and \\x09-\\x0D), so a word is a run of anything else.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Order-sensitive 64-bit hash of pairs of hashes."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of `length` consecutive words, from two overlapping halves."""
    if length == 1:
        return hashes
    if len(hashes) < length:
        return hashes[:0]
    half = (length + 1) // 2
    halves = window_hashes(hashes, half)
    count = len(hashes) - length + 1
    return combine(halves[:count], halves[length - half : length - half + count])


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of `n_words` words lie in a window of `length` words beginning at one of `starts`."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, n_words), -1)
    return np.cumsum(edges[:-1]) > 0
