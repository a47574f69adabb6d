"""Exact substring deduplication: remove passages that also occur in an earlier document.

Searching every shard's suffix array for every other shard's text would be quadratic in the corpus
size. Instead, windows are partitioned by anchor (see `anchors`), since equal windows share one:

1. Documents are hash-partitioned into blocks. Each block reports its distinct anchors to their
   buckets.
2. Anchors that occur in several documents are sent back, each with a route (a target partition).
3. Each block builds suffix arrays over the segments whose anchors it contains more than once. This
   resolves duplicates within the block, so only one of any number of copies is shuffled to its
   anchor's route.
4. Each route builds suffix arrays over the segments it receives, shard by shard, and merges them
   by binary search. This resolves duplicates across blocks.
5. Each block removes the bytes covered by its duplicate windows.

Hashes are only used for partitioning; windows are compared by their bytes. There are as many
buckets and routes as blocks, and they exchange all data as messages (see `parcels`).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsieve.llm.anchors import MIN_WIDTH, find_anchor_runs, hash_windows
from jobsieve.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    to_list_array,
    expand_ranges,
    release_memory,
    reuse_freed_memory,
    find_run_bounds,
    iter_row_slices,
    to_struct_array,
)
from jobsieve.llm.hashing import mix64
from jobsieve.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    get_group_id,
    deserialize_messages,
)
from jobsieve.llm.suffix_arrays import SHARD_BYTES, flag_duplicate_windows
from jobsieve.llm.texts import sanitize_text
from jobsieve.operators.joins import shuffle_partitions

_REPORTS_SCHEMA = pa.schema(
    {"to": "i4", "portion": "i8", "tag": "u4", "page": "u1", "holders": "u2"}
)
_REPLIES_SCHEMA = pa.schema(
    {
        "to": "i4",
        "portion": "i8",
        "bucket": "i4",
        "tag": "u4",
        "route": "i4",
        "contested": "bool",
    }
)
_CUTS_SCHEMA = pa.schema({"to": "i4", "start": "u4", "length": "u4"})
_SEGMENTS_SCHEMA = pa.schema(
    [*_CUTS_SCHEMA, ("block", "i4"), ("doc_id", "i8"), ("bytes", "binary")]
)
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
)

# Sentinel routes, in order: the anchor occurs in only one text; it occurs in only one block slice;
# its windows are partitioned by their own hashes; the window is a known duplicate.
_UNSHARED = -1
_STAY = -2
_SCATTER = -3
_REPEATED = -4

# A page is 4 KB of a block. Segments are capped at about 128 KB so that each fits in a shard.
_PAGE_BITS = 12
_SEGMENT_BITS = 17

_MAX_BLOCKS_PER_TASK = 32


def find_repeated_passages(
    documents: DataFrame,
    width: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 4 << 20,
    hot_anchor_holders: int = 4096,
    fan_out: int = 128,
) -> DataFrame:
    """Find the bytes covered by any `width`-byte window that also occurs under a smaller `doc_id`.

    Returns one row per input row: the input `row` as a struct without its text, `n_bytes`, the
    maximal duplicate `spans`, and the remaining bytes in `kept`. Texts are treated as UTF-8, and
    null as empty. Windows never cross documents and are matched against the original input.
    Matches within a text, or between rows with the same `doc_id`, are ignored. Null ids sort last,
    and empty input returns no rows. With `whole_characters`, spans are extended to character
    boundaries.

    A text longer than `block_bytes` is searched in overlapping slices, so a task holds only a few
    copies of its bytes. The windows of an anchor that occurs in more than `hot_anchor_holders`
    documents are spread over all routes, and a block sends at most `fan_out` messages per stage.
    None of these three parameters affects the result.
    """
    if width < MIN_WIDTH:
        raise ValueError(f"width must be at least {MIN_WIDTH}")
    total_bytes = (
        documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + width)).first()[0]
        or 0
    )
    n_partitions = shuffle_partitions(documents)
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(min(n_partitions, n_cores), -(-total_bytes // block_bytes))
    router = MessageRouter(
        n_blocks,
        max(min(n_partitions, n_blocks), n_blocks // _MAX_BLOCKS_PER_TASK),
        fan_out,
    )
    stages = _DedupStages(router, width, n_blocks, block_bytes, hot_anchor_holders)

    # All three reads of the blocks reuse the same shuffle output.
    blocks = router.grouped(
        documents.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
            .cast("int")
            .alias("group"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
            sanitize_text().cast("binary").alias("text"),
            F.struct("*").dropFields("text").alias("row"),
        )
    )
    reports = blocks.applyInArrow(
        lambda block: stages.report_anchors(block), MESSAGE_SCHEMA
    )
    replies = router.deliver(reports).applyInArrow(
        lambda messages: stages.choose_routes(messages), MESSAGE_SCHEMA
    )
    segments = blocks.cogroup(router.deliver(replies)).applyInArrow(
        lambda block, messages: stages.settle_block(block, messages), MESSAGE_SCHEMA
    )
    cuts = router.deliver(segments).applyInArrow(
        lambda messages: stages.settle_route(messages), MESSAGE_SCHEMA
    )
    return blocks.cogroup(router.deliver(cuts)).applyInArrow(
        lambda block, messages: _apply_cuts(block, messages, whole_characters),
        StructType.fromDDL(_RESULT_SCHEMA).add("row", documents.drop("text").schema),
    )


def remove_repeats(documents: DataFrame, width: int = 50) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from `text`, leaving other columns as is.

    Characters are never split. Rows that lose all their text are dropped. Null text becomes empty.
    """
    deduplicated = find_repeated_passages(documents, width, whole_characters=True)
    columns = {name: F.col("row")[name] for name in documents.columns}
    columns["text"] = F.col("kept").cast("string")
    retained = deduplicated.where((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    return retained.select([column.alias(name) for name, column in columns.items()])


class _BlockSlice(NamedTuple):
    """A slice of a block's bytes starting at `offset`. Usually it covers the whole block."""

    number: int
    offset: int
    data: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray

    def contents(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated bytes, bounds and document ids of the given segments."""
        bounds = lengths_to_bounds(lengths)
        data = np.empty(bounds[-1], np.uint8)
        for chunk in iter_row_slices(bounds, SHARD_BYTES):
            positions = expand_ranges(starts[chunk], lengths[chunk])
            data[bounds[chunk.start] : bounds[chunk.stop]] = self.data[positions]
        return (
            data,
            bounds,
            self.doc_ids[np.searchsorted(self.bounds, starts, "right") - 1],
        )


class _DedupStages:
    def __init__(
        self,
        router: MessageRouter,
        width: int,
        n_blocks: int,
        block_bytes: int,
        hot_threshold: int,
    ) -> None:
        self._post = router
        self._width = width
        self._n_blocks = n_blocks
        self._portion_bytes = block_bytes + block_bytes // 4
        self._hot_holders = hot_threshold

    def report_anchors(self, block: pa.Table) -> pa.Table:
        """Report every slice's distinct anchors, each with a containing page and document count."""
        messages = []
        for block_slice in self._portions(block):
            runs = find_anchor_runs(block_slice.data, block_slice.bounds, self._width)
            keys = self._keys(runs.anchors)
            order = np.argsort(keys, kind="stable")
            keys, key_bounds = keys[order], find_run_bounds(keys[order])
            doc_counts = np.diff(
                np.searchsorted(find_run_bounds(keys, runs.texts[order]), key_bounds)
            )
            keys = keys[key_bounds[:-1]]
            starts = runs.starts[order[key_bounds[:-1]]]
            reports = _build_table(
                _REPORTS_SCHEMA,
                to=keys >> 32,
                portion=block_slice.number,
                tag=keys,
                page=starts >> _PAGE_BITS,
                holders=np.minimum(doc_counts, 0xFFFF),
            )
            messages.append(self._post.send(reports, get_group_id(block)))
        return pa.concat_tables(messages)

    def choose_routes(self, messages: pa.Table) -> pa.Table:
        """Route each shared anchor. Rare ones are routed by page to keep copied passages whole."""
        _, slice_ids, tags, pages, local_counts = (
            col.to_numpy() for col in deserialize_messages(messages).columns
        )
        packed = np.sort(
            tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
        )
        order = packed.astype(np.uint32)
        tag_bounds = find_run_bounds(packed >> 32)
        n_slices = np.diff(tag_bounds)
        tag_starts = tag_bounds[:-1]
        doc_counts = np.add.reduceat(local_counts[order], tag_starts, dtype=np.int64)
        page_hashes = np.minimum.reduceat(
            mix64(slice_ids << 8 | pages)[order], tag_starts
        )

        is_rare = doc_counts <= self._hot_holders // 16
        routes = (
            mix64(np.where(is_rare, page_hashes, tags[order[tag_starts]]))
            % self._n_blocks
        ).astype(np.int32)
        routes[doc_counts > self._hot_holders] = _SCATTER
        routes[n_slices == 1] = _STAY
        routes[doc_counts == 1] = _UNSHARED
        report_routes = np.empty(len(tags), np.int32)
        report_routes[order] = np.repeat(routes, n_slices)
        is_shared = report_routes != _UNSHARED
        bucket = get_group_id(messages)
        replies = _build_table(
            _REPLIES_SCHEMA,
            to=slice_ids[is_shared] % self._n_blocks,
            portion=slice_ids[is_shared],
            bucket=bucket,
            tag=tags[is_shared],
            route=report_routes[is_shared],
            contested=local_counts[is_shared] > 1,
        )
        return self._post.send(replies, bucket)

    def settle_block(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit segments that may occur in other slices, plus confirmed cuts without their bytes."""
        replies = deserialize_messages(messages, _REPLIES_SCHEMA)
        block_id = get_group_id(block)
        outgoing = []
        for block_slice in self._portions(block):
            starts, lengths, routes = self._settle_portion(block_slice, replies)
            is_cut = routes == _REPEATED
            data, bounds, doc_ids = block_slice.contents(
                starts, np.where(is_cut, 0, lengths)
            )
            segments = _build_table(
                _SEGMENTS_SCHEMA,
                to=np.where(is_cut, block_id, routes),
                start=block_slice.offset + starts,
                length=lengths,
                block=block_id,
                doc_id=doc_ids,
                bytes=to_binary_array(data, bounds),
            )
            outgoing.append(self._post.send(segments, block_id))
        return pa.concat_tables(outgoing)

    def settle_route(self, messages: pa.Table) -> pa.Table:
        """Emit cuts for duplicates across slices, and forward the cuts already confirmed."""
        reuse_freed_memory()
        segments = deserialize_messages(messages)
        is_cut = pc.binary_length(segments["bytes"]).to_numpy() == 0
        known_cuts = segments.select(["block", "start", "length"]).filter(is_cut)
        segments = segments.filter(~is_cut).sort_by("doc_id")
        starts, lengths, block_ids, doc_ids = (
            segments[name].to_numpy() for name in ("start", "length", "block", "doc_id")
        )
        texts = flat_bytes(segments["bytes"].combine_chunks())
        is_duplicate = flag_duplicate_windows(*texts, doc_ids, self._width)
        segment_idx, offsets, lengths, is_duplicate = self._alike_parts(
            lengths, is_duplicate
        )
        spans = _build_table(
            _CUTS_SCHEMA,
            to=block_ids[segment_idx],
            start=starts[segment_idx] + offsets,
            length=lengths,
        )
        cuts = pa.concat_tables(
            [known_cuts.rename_columns(_CUTS_SCHEMA.names), spans.filter(is_duplicate)]
        )
        return self._post.send(cuts, get_group_id(messages))

    def _portions(self, block: pa.Table) -> Iterator[_BlockSlice]:
        """Yield slices that overlap by `width - 1` bytes, so each window lies in exactly one."""
        reuse_freed_memory()
        rows, data, bounds = _sort_block(block)
        n_slices = max(1, -(-len(data) // self._portion_bytes))
        slice_size = -(-len(data) // n_slices)
        doc_ids = rows["doc_id"].to_numpy()
        for i in range(n_slices):
            slice_id = i * self._n_blocks + get_group_id(block)
            offset = i * slice_size
            slice_data = data[offset : offset + slice_size + self._width - 1]
            yield _BlockSlice(
                slice_id,
                offset,
                slice_data,
                np.clip(bounds - offset, 0, len(slice_data)),
                doc_ids,
            )

    def _keys(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's bucket (high 32 bits) and tag within that bucket (low 32 bits)."""
        return ((anchors >> 32) % self._n_blocks << 32 | anchors & 0xFFFFFFFF).astype(
            np.int64
        )

    def _settle_portion(
        self, block_slice: _BlockSlice, replies: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and route of segments that are duplicates or need shuffling."""
        starts, n_windows, routes, is_shared_locally = self._shared_runs(
            block_slice, replies
        )
        candidates = block_slice.contents(
            *self._joined(starts[is_shared_locally], n_windows[is_shared_locally])
        )
        routes = np.repeat(routes, n_windows)
        is_candidate = np.repeat(is_shared_locally, n_windows)
        is_duplicate = flag_duplicate_windows(*candidates, self._width)
        routes[is_candidate] = np.where(is_duplicate, _REPEATED, routes[is_candidate])

        starts, lengths = self._joined(starts, n_windows)
        hot_windows = np.flatnonzero(routes == _SCATTER)
        segment_idx, offsets = self._locate(lengths, hot_windows)
        hashes = hash_windows(
            block_slice.data, starts[segment_idx] + offsets, self._width
        )
        routes[hot_windows] = hashes % self._n_blocks
        segment_idx, offsets, lengths, routes = self._alike_parts(lengths, routes)
        should_send = routes != _STAY
        return (
            (starts[segment_idx] + offsets)[should_send],
            lengths[should_send],
            routes[should_send],
        )

    def _shared_runs(
        self, block_slice: _BlockSlice, replies: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start, window count and route of each anchor run that received a reply.

        A fourth array flags the runs whose anchor also occurs in another text of this slice.
        """
        replies = replies.filter(pc.equal(replies["portion"], block_slice.number))
        *_, buckets, tags, routes, is_shared_locally = (
            col.to_numpy() for col in replies.columns
        )
        reply_keys = pa.array(buckets.astype(np.int64) << 32 | tags)
        runs = find_anchor_runs(block_slice.data, block_slice.bounds, self._width)
        reply_idx = (
            pc.index_in(self._keys(runs.anchors), reply_keys).fill_null(-1).to_numpy()
        )
        is_shared = reply_idx >= 0
        reply_idx = reply_idx[reply_idx >= 0]
        return (
            runs.starts[is_shared],
            runs.n_windows[is_shared],
            routes[reply_idx],
            is_shared_locally[reply_idx],
        )

    def _joined(
        self, starts: np.ndarray, n_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive runs into segments and return their starts and byte lengths."""
        window_bounds = lengths_to_bounds(n_windows)
        segment_bounds = find_run_bounds(
            starts - window_bounds[:-1], starts >> _SEGMENT_BITS
        )
        return (
            starts[segment_bounds[:-1]],
            np.diff(window_bounds[segment_bounds]) + self._width - 1,
        )

    def _locate(
        self, lengths: np.ndarray, window_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map window indices, counted across all segments, to segment indices and offsets."""
        window_bounds = lengths_to_bounds(lengths - (self._width - 1))
        segment_idx = np.searchsorted(window_bounds, window_idx, "right") - 1
        return segment_idx, window_idx - window_bounds[segment_idx]

    def _alike_parts(
        self, lengths: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split segments where window values change. Return (segment, offset, length, value)."""
        part_bounds = np.union1d(
            find_run_bounds(values), lengths_to_bounds(lengths - (self._width - 1))
        )
        part_lengths = np.diff(part_bounds) + self._width - 1
        return (
            *self._locate(lengths, part_bounds[:-1]),
            part_lengths,
            values[part_bounds[:-1]],
        )


def _apply_cuts(
    block: pa.Table, messages: pa.Table, whole_characters: bool
) -> pa.Table:
    release_memory()
    block, data, bounds = _sort_block(block)
    cuts = deserialize_messages(messages, _CUTS_SCHEMA)
    starts = cuts["start"].to_numpy().astype(np.int64)
    starts, ends = np.sort(starts), np.sort(starts + cuts["length"].to_numpy())
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    # Merge overlapping or adjacent cuts into one span, except across a document boundary.
    is_span_start = starts + np.isin(starts, bounds) > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    split_points = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
    )
    span_bounds = np.searchsorted(starts, bounds)
    relative_starts = starts - np.repeat(bounds[:-1], np.diff(span_bounds))
    return pa.table(
        {
            "n_bytes": np.diff(bounds),
            "spans": to_list_array(
                to_struct_array(start=relative_starts, length=ends - starts),
                span_bounds,
            ),
            "kept": to_binary_array(
                data[keep_mask], bounds - lengths_to_bounds(ends - starts)[span_bounds]
            ),
            "row": block["row"],
        }
    )


def _sort_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the block's rows, bytes and bounds, ordered consistently across stages and retries."""
    block = block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()
    return block, *flat_bytes(block["text"].chunk(0))


def _build_table(schema: pa.Schema, **columns: pa.Array | np.ndarray | int) -> pa.Table:
    """Build a table, truncating numbers to the schema's types and repeating scalars in each row."""

    def cast_column(field: pa.Field) -> pa.Array | np.ndarray:
        values = columns[field.name]
        if isinstance(values, pa.Array):
            return values
        return np.broadcast_to(values, len(columns["to"])).astype(
            field.type.to_pandas_dtype()
        )

    return pa.table(list(map(cast_column, schema)), schema=schema)
