"""Minimizer hashes (anchors) for sliding byte windows.

A window's anchor is the minimum hash of its shorter substrings, so it changes only every few bytes.
It depends only on the window's bytes: equal windows share an anchor, and windows with different
anchors cannot be equal.
"""

from typing import NamedTuple

import numpy as np

from jobsieve.llm.batches import sliding_byte_view, expand_ranges, find_run_bounds
from jobsieve.llm.hashing import HASH_MULTIPLIERS, mix64

MIN_WIDTH = 12

_WINDOW_BATCH_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray


def find_anchor_runs(data: np.ndarray, bounds: np.ndarray, width: int) -> AnchorRuns:
    """Return anchor runs covering every window of every text exactly once, ordered by offset."""
    run_offsets = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    for first in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        hashes = _min_hashes(
            data[first : first + _WINDOW_BATCH_SIZE + width - 1], width
        )
        local_offsets = find_run_bounds(hashes)[:-1]
        run_offsets.append(first + local_offsets)
        minimizers.append(hashes[local_offsets])
    run_offsets = np.concatenate(run_offsets)
    minimizers = np.concatenate(minimizers)

    text_ids = np.flatnonzero(np.diff(bounds) >= width)
    begin = bounds[text_ids]
    end = bounds[text_ids + 1] - width + 1
    first = np.searchsorted(run_offsets, begin, "right") - 1
    counts = np.searchsorted(run_offsets, end) - first
    run_ids = expand_ranges(first, counts)
    starts = np.maximum(run_offsets[run_ids], np.repeat(begin, counts))
    ends = np.minimum(
        np.append(run_offsets, len(data))[run_ids + 1], np.repeat(end, counts)
    )
    return AnchorRuns(
        starts, ends - starts, mix64(minimizers[run_ids]), np.repeat(text_ids, counts)
    )


def hash_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the full `width`-byte window at each offset in `starts`."""
    words = sliding_byte_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes


def _min_hashes(data: np.ndarray, width: int) -> np.ndarray:
    # Longer shingles produce fewer false positives; shorter shingles produce longer runs.
    shingle_size = 1 << (2 * width // 3).bit_length() - 1
    hashes = sliding_byte_view(data, "<u8")[:-7] * HASH_MULTIPLIERS[0]
    length = 8
    while length < shingle_size:
        left = hashes[:-length]
        hashes = (left ^ left >> 31) * HASH_MULTIPLIERS[1] + hashes[length:]
        length *= 2
    while length < width:
        step = min(length - shingle_size + 1, width - length)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        length += step
    return hashes
