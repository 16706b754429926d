"""64-bit hashes of words and of the word sequences that start at each position."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Word hashes that a task remembers.
KNOWN_WORDS = 1 << 19


class WordHashes(dict):
    """Hash by word, remembered for words seen lately."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxh64_intdigest(word)
        return code

    def codes(self, words: list[bytes]) -> np.ndarray:
        """The hash of each word."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def sequence_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` codes from each position."""
    n = max(0, len(codes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * FACTOR + codes[k : k + n]
    return out ^ (out >> np.uint64(31))
