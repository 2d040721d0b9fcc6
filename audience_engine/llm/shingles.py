"""Hashed word shingles of texts, with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

KEPT_WORDS = 300_000
KEPT_LENGTH = 64
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words (UTF-8), kept for as long as they are few."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) > KEPT_WORDS:
            self.clear()
        if len(word) <= KEPT_LENGTH:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits; different values stay different."""
    values = (values ^ (values >> np.uint64(31))) * _FACTOR
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; fewer words make one shorter run, none make none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    hashed = mix(words[:n])
    for k in range(1, size):
        hashed = mix(hashed + words[k:n + k])
    return hashed
