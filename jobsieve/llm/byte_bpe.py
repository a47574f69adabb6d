"""Byte-level BPE as Spark column expressions, for vocabularies in the `.tiktoken` rank format."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm.batches import (
    WorkerSingleton,
    apply_kernel,
    to_binary_array,
    lengths_to_bounds,
    get_row_bounds,
    flat_bytes,
    to_list_array,
    to_struct_array,
)
from jobsieve.llm.pair_merging import PairMerger
from jobsieve.llm.piece_cache import PieceCache
from jobsieve.llm.pretokenizer import PreTokenizer
from jobsieve.llm.texts import sanitize_text

_TEXT_BYTES_AT_ONCE = 1 << 20
_IDS_PER_BATCH = 1 << 19

# Re-encoding an evicted piece is cheap, so the cache can be small.
_CACHE_BYTES = 24 << 20


class ByteBpe:
    """Byte-level BPE tokenizer without special tokens. Works row by row, with no shuffle.

    Duplicate rows and other columns are preserved, and empty input produces empty output. Each text
    is encoded in full, which needs tens of bytes of memory per input byte.
    """

    def __init__(self, spark: SparkSession, ranks_file: str) -> None:
        self._shared = WorkerSingleton(spark, BatchCodec, read_ranks(ranks_file))

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of token `ids` and start byte `offsets`. Treat null as empty."""
        codec = self._shared
        return apply_kernel(
            lambda texts: codec.get().encode(texts),
            "ids array<int>, offsets array<int>",
            sanitize_text(text),
            limit=_TEXT_BYTES_AT_ONCE,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Nulls decode as empty; unknown ids raise."""
        codec = self._shared
        ids = F.coalesce(ids, F.array()).cast("array<int>")
        return apply_kernel(
            lambda batch: codec.get().decode(batch), "binary", ids, limit=_IDS_PER_BATCH
        )

    def decode_range(self, encoded: Column, start: Column, stop: Column) -> Column:
        """Return bytes `[start, stop)` of an encoded text, decoding only the overlapping tokens."""
        offsets = encoded["offsets"]
        first = F.greatest(
            F.size(F.filter(offsets, lambda offset: offset <= start)), F.lit(1)
        )
        last = F.size(F.filter(offsets, lambda offset: offset < stop))
        overlapping_ids = F.slice(
            encoded["ids"], first, F.greatest(last - first + 1, F.lit(0))
        )
        skip_bytes = start - F.zeroifnull(F.get(offsets, first - 1))
        return F.substring(self.decode(overlapping_ids), skip_bytes + 1, stop - start)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read and validate a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


class BatchCodec:
    """Worker-side BPE encoder and decoder for Arrow batches."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._pretokenizer = PreTokenizer()
        self._cache = PieceCache(PairMerger(ranks).encode, _CACHE_BYTES)
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._token_bytes = np.diff(get_row_bounds(self._tokens))

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, bounds = flat_bytes(texts)
        piece_bounds = self._pretokenizer.piece_bounds(data, bounds)
        ids, id_bounds = self._cache.encode(data, piece_bounds)
        id_bounds = id_bounds[np.searchsorted(piece_bounds, bounds)]
        offsets = lengths_to_bounds(self._token_bytes.take(ids))[:-1]
        offsets -= np.repeat(bounds[:-1], np.diff(id_bounds))
        return to_struct_array(
            ids=to_list_array(ids.view(np.int32), id_bounds),
            offsets=to_list_array(offsets.astype(np.int32), id_bounds),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        data, token_bounds = flat_bytes(self._tokens.take(ids.flatten()).fill_null(b""))
        return to_binary_array(data, token_bounds[get_row_bounds(ids)])
