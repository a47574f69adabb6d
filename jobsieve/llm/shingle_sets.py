"""Word shingle sets and MinHash signatures for a batch of texts."""

import numpy as np
import pyarrow as pa

from jobsieve.llm.batches import lengths_to_bounds, expand_ranges, find_run_bounds
from jobsieve.llm.hashing import HASH_MULTIPLIERS, mix64, hash_rows
from jobsieve.llm.word_numbers import encode_words


class ShingleSets:
    """The distinct word shingles of each text in a batch.

    A text shorter than `shingle_words` is a single shingle, and a text without words has none.
    Shingle ids are assigned from the words themselves, so sizes and overlaps are not affected by
    hash collisions.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        vocabulary, word_ids, n_words = encode_words(texts)
        # Pad each text with trailing zeros. Word id 0 is reserved for padding.
        text_bounds = lengths_to_bounds(n_words + shingle_words - 1)
        padded_ids = np.zeros(text_bounds[-1], np.int32)
        padded_ids[expand_ranges(text_bounds[:-1], n_words)] = word_ids + 1
        n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
        starts = expand_ranges(text_bounds[:-1], n_shingles)
        shingle_ids = _assign_shingle_ids(padded_ids, starts, shingle_words)

        packed_pairs = np.sort(
            np.repeat(np.arange(len(texts)), n_shingles) << 32 | shingle_ids
        )
        packed_pairs = packed_pairs[find_run_bounds(packed_pairs)[:-1]]
        self._members = packed_pairs.astype(np.int32)
        self._bounds = np.searchsorted(packed_pairs, np.arange(len(texts) + 1) << 32)
        self.sizes = np.diff(self._bounds)

        start_by_shingle = np.empty(shingle_ids.max(initial=-1) + 1, np.int64)
        start_by_shingle[shingle_ids] = starts
        word_hashes = np.append(np.uint64(0), hash_rows(vocabulary))
        hashes = np.zeros(len(start_by_shingle), np.uint64)
        for offset in range(shingle_words):
            hashes = hashes * HASH_MULTIPLIERS[0] + word_hashes.take(
                padded_ids.take(start_by_shingle + offset)
            )
        self._hashes = (mix64(hashes) >> 32).astype(np.uint32)
        self._marks = np.zeros(len(start_by_shingle), bool)

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return one row per text with the low byte of its minimum hash under each permutation."""
        nonempty_rows = np.flatnonzero(self.sizes)
        hashes = self._hashes.take(self._members)
        starts = self._bounds[nonempty_rows]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((n_hashes, len(self.sizes)), np.uint8)
        for minima, multiplier in zip(
            min_hashes, mix64(np.arange(1, n_hashes + 1)).astype(np.uint32) | 1
        ):
            minima[nonempty_rows] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        return min_hashes.T.copy()

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Count the shingles `row` shares with each of `other_rows`, which must be non-empty."""
        shingle_ids = self._members[self._bounds[row] : self._bounds[row + 1]]
        sizes = self.sizes[other_rows]
        self._marks[shingle_ids] = True
        is_shared = self._marks.take(
            self._members.take(expand_ranges(self._bounds[other_rows], sizes))
        )
        self._marks[shingle_ids] = False
        return np.add.reduceat(is_shared, lengths_to_bounds(sizes)[:-1], dtype=np.int64)


def _assign_shingle_ids(
    word_ids: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Assign dense, zero-based ids to the shingles at `starts`. Only equal shingles share an id."""

    def to_dense_ids(keys: np.ndarray) -> np.ndarray:
        return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)

    keys, word_bits = (
        np.zeros(len(starts), np.int64),
        int(word_ids.max(initial=0)).bit_length(),
    )
    for offset in range(length):
        if int(keys.max(initial=0)).bit_length() + word_bits > 63:
            keys = to_dense_ids(keys)
        keys = keys << word_bits | word_ids.take(starts + offset)
    return to_dense_ids(keys)
