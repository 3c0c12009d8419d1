"""MinHash signature and locality-sensitive hashing (LSH) banding utilities."""

from __future__ import annotations

import math

import numpy as np

from ledgerscore.llm.words import splitmix64


def make_hash_family(num_hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate the odd multipliers and the offsets for ``num_hashes`` universal hashes, ``a * x + b`` modulo 2**32."""
    random_bits = splitmix64(
        splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) + np.uint64(seed)
    )
    return random_bits.astype(np.uint32) | np.uint32(1), (
        random_bits >> np.uint64(32)
    ).astype(np.uint32)


def rows_per_band(similarity: float, num_hashes: int, max_miss_rate: float) -> int:
    """Return the largest band size with a false negative rate of at most ``max_miss_rate`` at this Jaccard similarity."""
    valid_sizes = [
        size
        for size in range(1, num_hashes + 1)
        if (1 - similarity**size) ** (num_hashes // size) <= max_miss_rate
    ]
    if not valid_sizes:
        raise ValueError(
            f"{num_hashes} hashes miss a similarity of {similarity:.3g} more often than {max_miss_rate:g}"
        )
    return max(valid_sizes)


def min_matching_hashes(
    similarity: float, num_hashes: int, max_miss_rate: float
) -> int:
    """Return a lower bound on the number of MinHash values shared by two sets with this similarity.

    The actual count falls below the bound with probability at most ``max_miss_rate``.
    """
    cumulative_prob = 0.0
    for num_matches in range(num_hashes):
        cumulative_prob += (
            math.comb(num_hashes, num_matches)
            * similarity**num_matches
            * (1 - similarity) ** (num_hashes - num_matches)
        )
        if cumulative_prob > max_miss_rate:
            return num_matches
    return num_hashes


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` signature values to a 64-bit key. Each band is seeded independently."""
    num_bands = signatures.shape[1] // band_size
    keys = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = splitmix64(keys + signatures[:, row : num_bands * band_size : band_size])
    return keys
