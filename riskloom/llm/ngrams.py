"""Hashed byte n-grams, used as character-level features by the classifiers."""

import numpy as np

# Odd hash multipliers: the 32-bit FNV prime, and 2 ** 32 divided by the golden ratio.
ROLL = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)


def ngram_hashes(data: np.ndarray, orders: range) -> list[np.ndarray]:
    """Return one array per n-gram length in ``orders``, with the 32-bit hash of the n-gram at each byte offset."""
    running_hashes = np.full(len(data), SPREAD)
    hashes_by_order = []
    for order in range(1, orders.stop):
        last_bytes = data[order - 1 :]
        running_hashes = (running_hashes[: len(last_bytes)] ^ last_bytes) * ROLL
        if order in orders:
            hashes_by_order.append(running_hashes)
    return hashes_by_order


def hashes_to_buckets(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each 32-bit hash to a bucket index below ``2 ** n_bits``."""
    return (hashes * SPREAD) >> (32 - n_bits)
