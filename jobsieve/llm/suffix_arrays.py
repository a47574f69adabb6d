"""Suffix and LCP arrays in NumPy, used to find duplicate windows across texts.

A window is a fixed-length byte substring of a single text.
"""

from bisect import bisect_right

import numpy as np

from jobsieve.llm.batches import (
    sliding_byte_view,
    expand_ranges,
    find_run_bounds,
    iter_row_slices,
)

# Small enough for a shard's arrays to fit in the CPU caches.
SHARD_BYTES = 1 << 18

_KASAI_LANE = 32
_KEYS_AT_ONCE = 1 << 16


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    Uses Larsson-Sadakane prefix doubling. Suffixes with the same prefix so far form a group, ranked
    by its last slot. Each pass sorts the groups that still have several members by the rank of the
    suffix one prefix length ahead, which doubles the sorted prefix length.
    """
    size = len(data)
    slots = suffixes = np.arange(size)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    prefix_len = 4
    keys = sliding_byte_view(data, ">u4").astype(np.int64) << 3 | np.minimum(
        size - slots, prefix_len
    )
    while len(slots):
        keys, suffixes = _sort_key_value_pairs(keys, suffixes, size.bit_length())
        suffix_array[slots] = suffixes
        if prefix_len >= depth:
            break
        bounds = find_run_bounds(keys)
        group_sizes = np.diff(bounds)
        ranks[suffixes] = group_ranks = np.repeat(
            slots[bounds[1:] - 1] + 1, group_sizes
        )
        unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << size.bit_length() | ranks.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at `depth`.

    Uses the algorithm of Kasai et al.: in text order, each suffix's LCP is at least the previous
    suffix's LCP minus one, so comparison resumes from there. Many segments of the text (lanes) are
    processed in lockstep, comparing eight bytes at a time.
    """
    size = len(data)
    ranks = np.full(size + 2, -1, np.int32)
    ranks[suffix_array] = np.arange(size)
    predecessors = np.append(size, suffix_array)[ranks[:size]]
    words = sliding_byte_view(data, "<u8")
    lcp = np.empty(size, np.int32)
    match_len = np.zeros(size // _KASAI_LANE + 1, np.int64)
    for step in range(_KASAI_LANE):
        starts = np.arange(step, size, _KASAI_LANE)
        prev_starts = predecessors[starts]
        match_len = match_len[: len(starts)]
        max_len = np.minimum(size - np.maximum(starts, prev_starts), depth)
        lanes = np.flatnonzero(match_len < max_len)
        while len(lanes):
            offsets = match_len[lanes]
            diff_bits = (
                words[starts[lanes] + offsets] ^ words[prev_starts[lanes] + offsets]
            )
            match_len[lanes] = offsets = offsets + (
                np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            )
            lanes = lanes[(diff_bits == 0) & (offsets < max_len[lanes])]
        lcp[starts] = match_len = np.minimum(match_len, max_len)
        # Order is arbitrary beyond `depth`, and the lower bound only holds if the two suffixes keep
        # their relative order after advancing one byte.
        match_len = np.maximum(match_len - 1, 0) * (
            ranks[prev_starts + 1] < ranks[starts + 1]
        )
    return lcp[suffix_array]


def flag_duplicate_windows(
    data: np.ndarray,
    bounds: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
    shard_bytes: int = SHARD_BYTES,
) -> np.ndarray:
    """Return a mask of the windows, in text order, that also occur in a text with a smaller id.

    Texts must be sorted by ascending id and be at least `width` bytes long. They are indexed in
    shards. Each shard's distinct windows are looked up in the merged suffix array of the previous
    shards, and the new ones are merged into it.
    """
    n_windows = np.diff(bounds) - width + 1
    merged = np.empty(0, np.int32)
    windows = sliding_byte_view(data, f"V{width}")
    duplicate_masks = [np.empty(0, bool)]
    for rows in iter_row_slices(bounds, shard_bytes):
        offset = bounds[rows.start]
        shard = data[offset : bounds[rows.stop]]
        starts = expand_ranges(bounds[rows], n_windows[rows])
        window_doc_ids = np.repeat(doc_ids[rows], n_windows[rows])
        first_idx, inverse = _deduplicate_windows(shard, starts - offset, width)
        starts = starts[first_idx]
        first_doc_ids = window_doc_ids[first_idx]

        positions, found = _binary_search(windows, merged, starts)
        first_doc_ids[found] = doc_ids[
            np.searchsorted(bounds, merged[positions[found]], "right") - 1
        ]
        duplicate_masks.append(first_doc_ids[inverse] < window_doc_ids)
        if rows.stop < len(doc_ids):
            merged = np.insert(merged, positions[~found], starts[~found])
    return np.concatenate(duplicate_masks)


def _deduplicate_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct window's first index, sorted by its bytes, and the inverse mapping."""
    suffix_array = build_suffix_array(data, width)
    run_ids = np.cumsum(
        build_lcp_array(data, suffix_array, width) < width, dtype=np.int32
    )
    window_by_start = np.full(len(data), -1, np.int32)
    window_by_start[starts] = np.arange(len(starts))
    sorted_idx = window_by_start[suffix_array]
    run_bounds = find_run_bounds(run_ids[sorted_idx >= 0])
    sorted_idx = sorted_idx[sorted_idx >= 0]
    inverse = np.empty(len(starts), np.int32)
    inverse[sorted_idx] = np.repeat(np.arange(len(run_bounds) - 1), np.diff(run_bounds))
    return np.minimum.reduceat(sorted_idx, run_bounds[:-1]), inverse


def _binary_search(
    windows: np.ndarray, known: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query window's insertion point in `known` and whether it is already present.

    Both must be sorted by window contents. Their bytes are gathered one chunk at a time.
    """

    def gather_keys(starts: np.ndarray) -> np.ndarray:
        # NumPy copies raw values several times faster than strings, but searches strings faster.
        return windows[starts].view(f"S{windows.itemsize}")

    positions = np.full(len(queries), len(known))
    found = np.zeros(len(queries), bool)
    cursor = 0
    for chunk_start in range(0, len(known), _KEYS_AT_ONCE):
        known_keys = gather_keys(known[chunk_start : chunk_start + _KEYS_AT_ONCE])
        end = bisect_right(
            queries,
            known_keys[-1:].tobytes(),
            cursor,
            key=lambda start: windows[start].tobytes(),
        )
        while cursor < end:
            query_slice = slice(cursor, cursor := min(cursor + _KEYS_AT_ONCE, end))
            keys = gather_keys(queries[query_slice])
            offsets = np.searchsorted(known_keys, keys)
            positions[query_slice], found[query_slice] = (
                chunk_start + offsets,
                known_keys.take(offsets) == keys,
            )
    return positions, found


def _sort_key_value_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    # Sorting packed integers is several times faster than an argsort.
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & (1 << value_bits) - 1
