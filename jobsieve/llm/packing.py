"""Pack tokenized documents into training sequences with little padding.

Each task tokenizes the documents that it reads and packs them in pools of bounded size, so neither
texts nor token ids are shuffled.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    expand_ranges,
    release_memory,
    iter_sliced_batches,
)
from jobsieve.llm.differencing import Segment, pack_windows
from jobsieve.llm.piece_cache import TOKEN_ID_DTYPE
from jobsieve.llm.texts import sanitize_text
from jobsieve.llm.tokenizing import create_shared_encoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

# A sequence id has the partition id in its high bits and a per-task counter in this many low bits.
_SEQUENCE_BITS = 33

_TEXT_BYTES_AT_ONCE = 1 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float | None = 0.01,
    pool_sequences: int = 256,
    pool_pieces: int = 32_768,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    A document is its tokenized `text` followed by `end_id`. It is split if it is longer than a
    sequence, or if keeping documents whole would push the padding fraction above `max_padding`;
    None allows any padding. The columns are `doc_id`, `start` (the piece's token offset in the
    document), `length`, `ids` (little-endian uint32), `doc_tokens`, `sequence_id` (unique but not
    consecutive) and `offset` (contiguous from 0). Pieces are balanced within pools, each limited to
    `pool_sequences` sequences or `pool_pieces` pieces.

    Null text is treated as empty. Every row is packed as a separate document, even if its `doc_id`
    is null or duplicated. Other columns are ignored, and empty input returns no rows. Each text is
    tokenized whole, which takes tens of bytes of memory per input byte.
    """
    if max_padding is not None and not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and below 1")
    shared_encoder = create_shared_encoder(documents.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            _split_documents(
                batch["doc_id"],
                *shared_encoder.get().encode(batch["text"], end_id),
                capacity,
            )
            for batch in iter_sliced_batches(batches, "text", _TEXT_BYTES_AT_ONCE)
        )
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for pool in _iter_pools(
            pieces, capacity, pool_sequences, max(pool_pieces, capacity)
        ):
            windows = pack_windows(
                pool["length"].to_numpy().tolist(), capacity, max_padding
            )
            yield _assign_to_sequences(pool, windows, next_sequence_id)
            next_sequence_id += len(windows)
        release_memory()

    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with its `n_tokens` and `ids`.

    The ids are padded to `capacity` unless the token count is already a power of two. Pass
    materialized pieces, so that a retried task sees the same packing.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded_ids = F.rpad(
        "ids",
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


def _split_documents(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document into pieces of `capacity` tokens plus any remainder."""
    doc_lengths = np.diff(bounds)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = expand_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    piece_bounds = np.append(bounds[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(piece_bounds),
            "ids": to_binary_array(ids, piece_bounds),
            "doc_tokens": doc_lengths[doc_indices],
        }
    )


def _iter_pools(
    pieces: Iterator[pa.RecordBatch], capacity: int, max_sequences: int, max_pieces: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces into pools. All but the last end at or just below a multiple of `capacity`."""
    pending = []
    for batch in pieces:
        remaining = pa.concat_batches([*pending, batch])
        while True:
            token_offsets = lengths_to_bounds(
                remaining["length"][:max_pieces].to_numpy()
            )
            n_sequences = min(token_offsets[-1] // capacity, max_sequences)
            if n_sequences < max_sequences and len(remaining) < max_pieces:
                break
            end = np.searchsorted(token_offsets, n_sequences * capacity, "right") - 1
            yield remaining[:end]
            remaining = remaining[end:]
        pending = [remaining] if len(remaining) else []
    yield from pending


def _assign_to_sequences(
    pool: pa.RecordBatch, windows: list[list[Segment]], first_id: int
) -> pa.RecordBatch:
    lengths, piece_indices, starts = np.array(
        list(chain.from_iterable(windows)), np.int64
    ).T
    segment_counts = list(map(len, windows))
    window_indices = np.repeat(np.arange(len(windows)), segment_counts)
    id_bytes, byte_bounds = flat_bytes(pool["ids"])
    ids = id_bytes.view(TOKEN_ID_DTYPE)[
        expand_ranges(
            byte_bounds[piece_indices] // TOKEN_ID_DTYPE.itemsize + starts, lengths
        )
    ]
    offsets = lengths_to_bounds(lengths)
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(piece_indices),
            "start": pool["start"].to_numpy()[piece_indices] + starts,
            "length": lengths,
            "ids": to_binary_array(ids, offsets),
            "doc_tokens": pool["doc_tokens"].take(piece_indices),
            "sequence_id": first_id + window_indices,
            "offset": offsets[:-1]
            - offsets[lengths_to_bounds(segment_counts)][window_indices],
        }
    )
