"""Cache the token ids of short text pieces to avoid re-encoding repeated pieces."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobsieve.llm.batches import to_binary_array, get_row_bounds, flat_bytes
from jobsieve.llm.hashing import hash_rows

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CAPACITY_BYTES = 56 << 20

# Memory budget per entry: its hash slots, its two bounds, and a typical piece with its token ids.
_SLOTS, _PIECE_BYTES, _ID_BYTES = 3, 12, 20
_ENTRY_BYTES = 4 * (_SLOTS + 2) + _PIECE_BYTES + _ID_BYTES


class PieceCache:
    """Caches a function that encodes a list of pieces into flat token ids and bounds.

    Entries are stored in flat arrays, which use a third of the memory of a dict. Each piece hashes
    to two candidate slots. Free slots point to entry 0, the empty piece.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        capacity_bytes: int = _CAPACITY_BYTES,
    ) -> None:
        size = max(capacity_bytes // _ENTRY_BYTES, 2)
        self._encode = encode
        self._slots = np.zeros(_SLOTS * size, np.int32)
        self._pieces = _BinaryBuffer(size, _PIECE_BYTES)
        self._ids = _BinaryBuffer(size, _ID_BYTES)

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces of `data` delimited by `bounds`. Return flat ids and their bounds."""
        pieces = to_binary_array(data, bounds).dictionary_encode()
        unique_pieces = pieces.dictionary
        slots = hash_rows(unique_pieces).view(np.uint32).reshape(-1, 2).T % len(
            self._slots
        )
        entries = np.zeros(len(unique_pieces), np.int32)
        is_miss = np.ones(len(unique_pieces), bool)
        for candidates in self._slots[slots]:
            is_hit = np.array(pc.equal(self._pieces.take(candidates), unique_pieces))
            entries[is_hit], is_miss[is_hit] = candidates[is_hit], False
        ids_by_piece = self._ids.take(entries)
        if is_miss.any():
            uncached_pieces = unique_pieces.filter(is_miss)
            ids, id_bounds = self._encode(
                uncached_pieces.to_numpy(zero_copy_only=False).tolist()
            )
            encoded = to_binary_array(ids.astype(TOKEN_ID_DTYPE), id_bounds)
            ids_by_piece = pc.replace_with_mask(ids_by_piece, is_miss, encoded)
            self._remember(uncached_pieces, encoded, slots[:, is_miss])
        id_bytes, byte_bounds = flat_bytes(
            ids_by_piece.cast(pa.large_binary()).take(pieces.indices)
        )
        return id_bytes.view(TOKEN_ID_DTYPE), byte_bounds // TOKEN_ID_DTYPE.itemsize

    def _remember(self, pieces: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        def count_insertable() -> int:
            return min(self._pieces.room_for(pieces), self._ids.room_for(ids))

        if count_insertable() < len(pieces):
            # Evict the newer half, since frequent pieces tend to be cached early.
            self._pieces.count = self._ids.count = -(-self._ids.count // 2)
            self._slots[self._slots >= self._ids.count] = 0
        count = count_insertable()
        primary_slots, secondary_slots = slots[:, :count]
        target_slots = np.where(
            self._slots[primary_slots] == 0, primary_slots, secondary_slots
        )
        free_indices = np.flatnonzero(self._slots[target_slots] == 0)
        self._slots[target_slots[free_indices]] = self._ids.count + free_indices
        self._pieces.extend(pieces[:count])
        self._ids.extend(ids[:count])


class _BinaryBuffer:
    """Fixed-capacity storage for binary values. Entry 0 is the empty value."""

    def __init__(self, size: int, bytes_per_row: int) -> None:
        self._data = np.empty(size * bytes_per_row, np.uint8)
        self._bounds = np.zeros(size + 1, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)

    def room_for(self, rows: pa.Array) -> int:
        free_bytes = len(self._data) - self._bounds[self.count]
        max_rows = int(np.searchsorted(get_row_bounds(rows), free_bytes, "right")) - 1
        return min(max_rows, len(self._bounds) - 1 - self.count)

    def extend(self, rows: pa.Array) -> None:
        data, bounds = flat_bytes(rows)
        used_bytes = int(self._bounds[self.count])
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.count : self.count + len(bounds)] = used_bytes + bounds
        self.count += len(rows)
