"""Vectorised NumPy hash functions for integer and string arrays."""

import numpy as np
import pyarrow as pa

from jobsieve.llm.batches import (
    lengths_to_bounds,
    flat_bytes,
    sliding_byte_view,
    expand_ranges,
)

# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix integers into uniformly distributed 64-bit hashes."""
    values = values.astype(np.uint64)
    for multiplier in HASH_MULTIPLIERS:
        values = (values ^ values >> 31) * multiplier
    return values ^ values >> 31


def hash_rows(rows: pa.Array) -> np.ndarray:
    """Hash each string or binary value to 64 bits by summing the hashes of its 8-byte words."""
    data, bounds = flat_bytes(rows)
    lengths = np.diff(bounds)
    word_counts = -(-lengths // 8)
    offsets = 8 * expand_ranges(np.zeros_like(word_counts), word_counts)
    words = sliding_byte_view(data, "<u8")[
        np.repeat(bounds[:-1], word_counts) + offsets
    ]
    remaining_bytes = np.repeat(lengths, word_counts) - offsets
    words <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(mix64(words ^ mix64(remaining_bytes)))
    )
    return np.diff(prefix_sums[lengths_to_bounds(word_counts)])
