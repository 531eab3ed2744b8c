"""Word shingling and min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity,
and the same holds for the maximum. Keeping both yields two signature values per permutation.
The two never come from the same element, which lowers the estimator's variance without adding bias.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of shingles permuted at a time, chosen to fit in the CPU cache.
_CHUNK_SIZE = 512


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle, and a text without words yields none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(shingle_words, len(words))):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class MinMaxHasher:
    """Computes signatures of ``bands * rows`` values using half as many permutations.

    Sets with Jaccard similarity s share no LSH band with probability at most ``(1 - s ** rows) ** bands``.
    Each band holds only minima or only maxima, so its values are independent.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0):
        if bands % 2:
            raise ValueError(
                "The number of bands must be even: half hold minima and half hold maxima."
            )
        rng = np.random.default_rng(seed)
        # Multiplying by an odd number permutes the 32-bit values.
        self._multipliers = rng.integers(
            2**32, size=bands * rows // 2, dtype=np.uint32
        ) | np.uint32(1)
        self._band_weights = rng.integers(2**64, size=(bands, rows), dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of a non-empty set, followed by the per-permutation maxima."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        minima = np.full_like(self._multipliers, 2**32 - 1)
        maxima = np.zeros_like(self._multipliers)
        for start in range(0, len(values), _CHUNK_SIZE):
            permuted = values[start : start + _CHUNK_SIZE] * self._multipliers
            np.minimum(minima, permuted.min(axis=0), out=minima)
            np.maximum(maxima, permuted.max(axis=0), out=maxima)
        return np.concatenate([minima, maxima])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per signature band, or no keys for an empty set."""
        if not shingles.size:
            return np.empty(0, np.int64)
        banded = self.signature(shingles).reshape(self._band_weights.shape)
        return (banded * self._band_weights).sum(axis=1).view(np.int64)
