"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Two fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. The
search builds a posting list for each (position, byte), counts the lists that each pair shares,
keeps the pairs that reach that minimum and verifies their exact Hamming distance.

A single index over the whole corpus would have only 2,048 posting lists, so one is built per cell.
A near-duplicate pair has at least half of its matching bytes in the same half of the fingerprint; a
cell contains the fingerprints that match on one such combination of positions. Every near-duplicate
pair therefore shares a cell.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.batches import (
    apply_kernel,
    lengths_to_bounds,
    get_row_bounds,
    expand_ranges,
    find_run_bounds,
    iter_row_slices,
)
from jobsieve.llm.texts import sanitize_text, word_ngrams, split_words
from jobsieve.operators.components import connected_components, label_components
from jobsieve.operators.joins import (
    broadcast_if_small,
    lookup_join,
    shuffle_partitions,
    build_bloom_filter,
    apply_bloom_filter,
)
from jobsieve.sources.scratch import materialize, materialize_with_metric

_BYTES = 8
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"

# Oversized cells are split into blocks of about this size, and every pair of blocks is searched.
BLOCK_ROWS = 256

_HASHES_AT_ONCE = 1 << 19
_PAIRS_AT_ONCE = 1 << 19


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id`, a distinguishing `text_hash` and its SimHash `fingerprint`.

    A fingerprint bit is set if it is set in over half the XXH64 hashes (seed 42) of the text's word
    shingles. Only A-Z are lowercased. A text shorter than `shingle_words` is a single shingle; a
    null text or one without words has fingerprint 0.
    """
    text = F.col("text")
    ascii_lowercased = F.translate(text, _ALPHABET.upper(), _ALPHABET)
    lowercased = F.when(F.length(text) == F.octet_length(text), F.lower(text))
    tokenized = documents.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        split_words(lowercased.otherwise(ascii_lowercased)).alias("words"),
    )
    hashes = F.transform(
        word_ngrams(F.col("words"), shingle_words), lambda shingle: F.xxhash64(shingle)
    )
    fingerprint = apply_kernel(_majority_bits, "long", hashes, limit=_HASHES_AT_ONCE)
    return tokenized.select("doc_id", "text_hash", fingerprint.alias("fingerprint"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row. Other columns are ignored.

    Fingerprints within `max_distance` bits are linked, and `component_id` is the smallest `doc_id`
    in the connected component. Null and empty texts have fingerprint 0, which links like any other.
    Rows with a duplicate or null `doc_id` are included; a null id is never the `component_id` of a
    group that has a non-null id. Empty input returns no rows. A task holds the shingles of one text
    at a time, using tens of bytes of memory per byte of text.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    grouped = lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
    )
    component_id = F.coalesce("first.doc_id", "doc_id")
    return grouped.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the `near_duplicate_groups`.

    Rows with the same id and text are deduplicated too. Other texts are shuffled once, or not at
    all if the keys to drop are small enough to broadcast.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    grouped = lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
    )
    duplicate_keys, has_duplicate_representative = materialize_with_metric(
        grouped.filter(F.isnotnull("first"))
        .groupBy(
            _row_key().alias("identity"),
            (F.col("first") == _row_key()).alias("is_first"),
        )
        .agg(F.count("*").alias("n"))
        .filter(~F.col("is_first") | (F.col("n") > 1)),
        F.max("is_first"),
    )
    row_key = _row_key(F.xxhash64(sanitize_text())).alias("identity")
    keyed_rows = documents.select(row_key, F.struct("*").alias("row"))
    retained = keyed_rows.join(
        broadcast_if_small(duplicate_keys.select("identity")), "identity", "left_anti"
    )
    if has_duplicate_representative:
        representative_keys = broadcast_if_small(
            duplicate_keys.filter("is_first").select("identity")
        )
        # Duplicates are dropped map-side, so a heavily repeated row does not become a hot key.
        candidates = apply_bloom_filter(
            keyed_rows, build_bloom_filter(representative_keys), ["identity"]
        ).dropDuplicates(["identity"])
        retained = retained.union(
            candidates.join(representative_keys, "identity", "left_semi")
        )
    return retained.select("row.*")


def spanning_links(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all near-duplicate pairs."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            "linked fingerprints share a byte only if max_distance is 0 to 7"
        )
    masks = F.explode(
        F.array(*(F.lit(mask).cast("long") for mask in _cell_masks(max_distance)))
    )
    entries = distinct_fingerprints.select("fingerprint", masks.alias("mask")).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "cell"
        ),
    )
    block_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")
    )
    oversized_cells = materialize(block_counts.filter(F.col("blocks") > 2))

    block_id = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_block_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), block_id
    )
    block_pair_keys = F.transform(
        other_block_ids,
        lambda other: F.xxhash64(
            "cell", F.least(block_id, other), F.greatest(block_id, other)
        ),
    )
    # Spark would size tasks by input bytes, which underestimates the work in an oversized cell.
    return (
        lookup_join(entries, oversized_cells, ["cell"])
        .select(
            F.explode(F.coalesce(block_pair_keys, F.array("cell"))).alias("cell"),
            "fingerprint",
        )
        .repartition(shuffle_partitions(distinct_fingerprints), "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            lambda batches: _find_similar_pairs(batches, max_distance), "a long, b long"
        )
    )


def _row_key(text_hash: Column | None = None) -> Column:
    """Build a key that identifies a row and sorts by `doc_id`, nulls last."""
    text_hash = F.col("text_hash") if text_hash is None else text_hash
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", text_hash.alias("text_hash")
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each duplicate or linked `fingerprint` to `first`, the smallest row key in its group."""
    aggregations = F.min(_row_key()).alias("first"), F.count("*").alias("n")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    components = connected_components(
        spanning_links(distinct_fingerprints, max_distance)
    )
    members = materialize(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter(F.isnotnull("component") | (F.col("n") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    labeled = lookup_join(
        members.select("fingerprint", "component"), representatives, ["component"]
    )
    return materialize(labeled.drop("component"))


def _cell_masks(max_distance: int) -> list[int]:
    n_positions = -(-(_BYTES - max_distance) // 2)
    position_sets = [
        combo
        for half in (range(4), range(4, 8))
        for combo in combinations(half, n_positions)
    ]
    return [
        int.from_bytes(
            [0xFF * (byte in positions) for byte in range(_BYTES)],
            "little",
            signed=True,
        )
        for positions in position_sets
    ]


def _majority_bits(hashes: pa.ListArray) -> pa.Array:
    counts = np.diff(get_row_bounds(hashes))
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for values in _byte_columns(hashes.flatten().to_numpy())
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view(np.int64)
    )


def _find_similar_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        bounds = find_run_bounds(batch["cell"].to_numpy())
        has_pairs = np.diff(bounds) > 1
        starts = bounds[:-1][has_pairs]
        sizes = np.diff(bounds)[has_pairs]
        for chunk in iter_row_slices(
            lengths_to_bounds(sizes * sizes // 2), _PAIRS_AT_ONCE
        ):
            fingerprints = batch["fingerprint"].to_numpy()[
                expand_ranges(starts[chunk], sizes[chunk])
            ]
            cell_ids = np.repeat(np.arange(len(sizes[chunk])), sizes[chunk])
            roots = label_components(
                len(fingerprints),
                *_find_verified_pairs(cell_ids, fingerprints, max_distance)
            )
            is_non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
            )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = find_run_bounds(rows["cell"].to_numpy())[-2]
        yield rows[:last_cell_start]
        pending = [rows[last_cell_start:]]
    yield from pending


def _find_verified_pairs(
    cell_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of fingerprints that share a cell and are within `max_distance` bits.

    A posting list that covers its whole cell lowers the cell's required match count instead of
    generating every pair. That count never drops below one, so every candidate is still generated.
    """
    cell_sizes = np.bincount(cell_ids)
    required_matches = np.full(len(cell_sizes), _BYTES - max_distance)
    next_idx = np.arange(1, len(fingerprints) + 1)
    candidate_pairs = []
    for values in _byte_columns(fingerprints):
        keys = 256 * cell_ids + values
        postings = np.argsort(keys, kind="stable")
        list_bounds = find_run_bounds(keys[postings])
        list_sizes = np.diff(list_bounds)
        list_cells = cell_ids[postings[list_bounds[:-1]]]
        is_skipped = (list_sizes == cell_sizes[list_cells]) & (
            required_matches[list_cells] > 1
        )
        required_matches[list_cells[is_skipped]] -= 1
        n_pairs = np.where(
            np.repeat(is_skipped, list_sizes),
            0,
            np.repeat(list_bounds[1:], list_sizes) - next_idx,
        )
        candidate_pairs.append(
            np.repeat(postings, n_pairs) << 32
            | postings[expand_ranges(next_idx, n_pairs)]
        )
    pairs, match_counts = np.unique(np.concatenate(candidate_pairs), return_counts=True)
    left, right = np.divmod(
        pairs[match_counts >= required_matches[cell_ids[pairs >> 32]]], 1 << 32
    )
    is_similar = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_similar], right[is_similar]


def _byte_columns(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _BYTES).T
