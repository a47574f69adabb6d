"""Rank-based byte-pair encoding: the adjacent pair forming the lowest-ranked token merges first."""

import heapq

import numpy as np

from jobsieve.llm.batches import lengths_to_bounds, expand_ranges

_NO_MERGE = np.iinfo(np.int32).max

# Vectorized merging is quadratic in piece length, so longer pieces use a heap instead.
_MAX_VECTORIZED_BYTES = 48


class PairMerger:
    """Applies BPE merges. A token's rank is also its id, and ties go to the leftmost pair."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._of_byte = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in pairs] + [np.iinfo(np.int64).max])
        self._merged = np.array([rank for _, rank in pairs] + [_NO_MERGE], np.int32)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-piece bounds. Pieces in the vocabulary map to one token."""
        counts = np.fromiter(map(len, pieces), np.int64)
        starts = lengths_to_bounds(counts)[:-1]
        ids = self._of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        for i, piece in enumerate(pieces):
            if piece in self._ranks:
                ids[starts[i]], counts[i] = self._ranks[piece], 1
        short_indices = np.flatnonzero(counts <= _MAX_VECTORIZED_BYTES)
        for i in np.flatnonzero(counts > _MAX_VECTORIZED_BYTES):
            merged = self._merge_with_heap(pieces[i])
            ids[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)
        counts[short_indices] = self._merge_in_lockstep(
            ids, starts[short_indices], counts[short_indices]
        )
        return ids[expand_ranges(starts, counts)], lengths_to_bounds(counts)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    def _merge_in_lockstep(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized merges in place and return the new piece lengths.

        Pieces with the same token count form a matrix. Each iteration merges one pair per row,
        which removes a column, and pieces of the new width are then appended as rows.
        """
        counts = lengths.copy()
        max_length = lengths.max(initial=1)
        active = np.empty(0, np.int64)
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.int32)
        for width in range(max_length, 1, -1):
            columns = np.arange(width)
            new_pieces = np.flatnonzero(lengths == width)
            new_tokens = ids[starts[new_pieces, None] + columns]
            active = np.append(active, new_pieces)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            done = ranks.min(axis=1) == _NO_MERGE
            ids[starts[active[done], None] + columns], counts[active[done]] = (
                tokens[done],
                width,
            )
            active = active[~done]
            tokens = tokens[~done]
            ranks = ranks[~done]

            merge_pos = ranks.argmin(axis=1)[:, None]
            tokens = np.where(columns[:-1] < merge_pos, tokens[:, :-1], tokens[:, 1:])
            np.put_along_axis(
                tokens, merge_pos, np.take_along_axis(ranks, merge_pos, 1), 1
            )
            ranks = np.where(columns[:-2] < merge_pos, ranks[:, :-1], ranks[:, 1:])
            for pair_pos in (merge_pos[:, 0] - 1, merge_pos[:, 0]):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[rows]
                ranks[rows, left] = self._rank(
                    tokens[rows, left], tokens[rows, left + 1]
                )
        ids[starts[active]], counts[active] = tokens[:, 0], 1
        return counts

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        size = len(piece)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        heap = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < size:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(size):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]
