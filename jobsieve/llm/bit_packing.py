"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

A file contains blocks of packed ids, a document index, a block index and a footer. Each block is
byte-aligned and holds whole documents. All ids have the same bit width, so the block index is
enough to locate any id. Numbers are little-endian.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from jobsieve.llm.batches import lengths_to_bounds
from jobsieve.llm.piece_cache import TOKEN_ID_DTYPE

_MAGIC = b"BITTOK01"
_FOOTER = "<qqq8s"  # bit width, document count, block count, magic bytes
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
_BLOCK = np.dtype([("byte_offset", "<i8"), ("first_id", "<i8")])

# Pack and unpack ids in groups of eight, which are byte-aligned at any bit width.
_GROUP = 8


def bits_for(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack ids into `ceil(len(ids) * bits / 8)` bytes, least significant bit first."""
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"these ids cannot be stored in {bits} bits each")
    groups = np.pad(ids, (0, -len(ids) % _GROUP)).reshape(-1, _GROUP)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_GROUP):
        offset, shift = divmod(lane * bits, 8)
        shifted = (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range(_bits_to_bytes(shift + bits)):
            packed[:, offset + byte] |= shifted[:, byte]
    return packed.ravel()[: _bits_to_bytes(len(ids) * bits)]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids from the output of `pack_bits`."""
    n_groups = -(-count // _GROUP)
    padded = bytes(packed).ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, _GROUP), TOKEN_ID_DTYPE)
    for lane in range(_GROUP):
        offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, offset, bits) >> shift & (1 << bits) - 1
        )
    return ids.ravel()[:count]


def write_token_file(
    file: pa.NativeFile,
    bits: int,
    blocks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> tuple[int, int]:
    """Write blocks of (doc_ids, flat ids, bounds) and return the document and token counts."""
    index_chunks = [np.empty(0, _DOCUMENT)]
    block_index = []
    bytes_written = 0
    n_tokens = 0
    for doc_ids, ids, bounds in blocks:
        columns = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(bounds)]
        index_chunks.append(np.rec.fromarrays(columns, dtype=_DOCUMENT))
        block_index.append((bytes_written, n_tokens))
        bytes_written += file.write(pack_bits(ids, bits))
        n_tokens += len(ids)
    doc_index = np.concatenate(index_chunks)
    file.write(doc_index.tobytes())
    file.write(np.array(block_index, _BLOCK).tobytes())
    file.write(struct.pack(_FOOTER, bits, len(doc_index), len(block_index), _MAGIC))
    return len(doc_index), n_tokens


class TokenFile:
    """Random-access reader for an open file. Document `i` is `ids(bounds[i], bounds[i + 1])`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_pos = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(footer_pos, 0))
        if footer_pos < 0 or not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        self.bits, n_documents, n_blocks, _ = struct.unpack(_FOOTER, footer)
        blocks_pos = footer_pos - n_blocks * _BLOCK.itemsize
        docs_pos = blocks_pos - n_documents * _DOCUMENT.itemsize
        self._blocks = np.frombuffer(
            file.read_at(footer_pos - blocks_pos, blocks_pos), _BLOCK
        )
        doc_index = np.frombuffer(
            file.read_at(blocks_pos - docs_pos, docs_pos), _DOCUMENT
        )
        self.doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["id_is_null"].copy()
        )
        self.bounds = lengths_to_bounds(doc_index["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, reading only the required bytes."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"the file has no ids {start} to {stop}")
        block_bounds = np.append(self._blocks["first_id"], self.bounds[-1])
        chunks = [np.empty(0, TOKEN_ID_DTYPE)]
        while start < stop:
            block = np.searchsorted(block_bounds, start, "right") - 1
            end = min(stop, block_bounds[block + 1])
            first_group, n_skipped = divmod(int(start - block_bounds[block]), _GROUP)
            count = n_skipped + int(end - start)
            offset = self._blocks["byte_offset"][block] + first_group * self.bits
            packed = self._file.read_at(_bits_to_bytes(count * self.bits), offset)
            chunks.append(unpack_bits(packed, self.bits, count)[n_skipped:])
            start = end
        return np.concatenate(chunks)


def _bits_to_bytes(bits: int) -> int:
    return (bits + 7) // 8
