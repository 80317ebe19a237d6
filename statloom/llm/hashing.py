"""64-bit hashes of words and word n-grams that are deterministic across processes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of SplitMix64.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words. Returns an empty array if there are fewer than `width` words."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for offset in range(1, width):
        combined = combined * _GOLDEN_RATIO_64 + hashes[offset : offset + count]
    combined = (combined ^ (combined >> np.uint64(30))) * _FIRST_MULTIPLIER
    combined = (combined ^ (combined >> np.uint64(27))) * _SECOND_MULTIPLIER
    return combined ^ (combined >> np.uint64(31))
