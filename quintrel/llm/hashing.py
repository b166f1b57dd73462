"""Word and n-gram hashing with NumPy. Hashes are deterministic across processes."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(items: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash for each n-gram of 64-bit items. Only the high bits are well mixed."""
    num_ngrams = max(len(items) - ngram_size + 1, 0)
    hashes = items[:num_ngrams] * GOLDEN_GAMMA
    for offset in range(1, ngram_size):
        hashes += items[offset : offset + num_ngrams]
        hashes *= GOLDEN_GAMMA
    return hashes
