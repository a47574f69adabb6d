"""Near-duplicate detection using MinHash LSH, with candidates verified by `sequential_verifier`.

Candidate pairs are never materialized as a table, so duplicate groups can be arbitrarily large:

1. Identical texts become one node. Nodes with a matching signature band share a bucket.
2. A node's family id is the minimum node id across its buckets. Small families are pooled into
   blocks of bounded size, and large families are split across several blocks.
3. Duplicate edges are found within each block. A few texts from a split family are also replicated
   to another of its blocks, which is enough to connect a dense cluster of near duplicates.
4. In buckets that still span several components, signatures are compared across components in
   tiles. Only texts that pass this filter are shuffled for verification against the other block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    get_row_bounds,
    flat_bytes,
    expand_ranges,
    release_memory,
    find_run_bounds,
    iter_sliced_batches,
    iter_row_slices,
)
from jobsieve.llm.hashing import mix64
from jobsieve.llm.sequential_verifier import BAND_HASHES, SequentialVerifier
from jobsieve.llm.shingle_sets import ShingleSets
from jobsieve.llm.texts import sanitize_text
from jobsieve.operators.components import connected_components, with_component
from jobsieve.operators.joins import (
    broadcast_if_small,
    lookup_join,
    shuffle_partitions,
    build_bloom_filter,
    apply_bloom_filter,
)
from jobsieve.sources.scratch import materialize, materialize_with_metric

# Fixed overhead added to each text's shingle count, which bounds the number of texts per block.
_WEIGHT_OF_A_TEXT = 256
_VISITORS_PER_BLOCK = 32

_TEXT_BYTES_AT_ONCE = 1 << 20
_MEMBERS_AT_ONCE = 1 << 14
_PAIRS_AT_ONCE = 1 << 15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_probability: float = 1e-7,
    block_shingles: int = 1 << 19,
    tile_side: int = 512,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` per row, ignoring other columns.

    Each text is reduced to its distinct shingles, with only A-Z lower-cased; a text shorter than
    `shingle_words` has one shingle. Texts share an edge if their Jaccard similarity is at least
    `min_percent`. There are no false positives, and a true edge is missed with probability at most
    `miss_probability`. `component_id` is the minimum `doc_id` in the connected component, and
    `kept` is true for rows with that id.

    Null texts and texts without words have no edges. Rows with duplicate or null ids are processed
    normally, but `component_id` is null only if the group has no other id. Empty input returns no
    rows. A task uses about 100 bytes of memory per word in a block, or in its longest texts.
    Neither `block_shingles` nor `tile_side` affects the result.
    """
    verifier = SequentialVerifier(shingle_words, min_percent, miss_probability)
    sketches = materialize(_compute_signatures(documents, verifier))
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    buckets = _find_candidate_buckets(nodes, verifier.n_hashes // BAND_HASHES)
    candidates = _join_texts(_assign_blocks(nodes, buckets, block_shingles), documents)

    tile = F.explode(F.array_distinct(F.array("block", "visited"))).alias("tile")
    singletons = candidates.select(tile, F.col("node").alias("component"), "text")
    local_components = connected_components(_find_duplicate_edges(singletons, verifier))
    grouped = materialize(
        candidates.drop("text")
        .join(local_components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    cross_block_candidates = _meetings_across_blocks(
        buckets, grouped, verifier, tile_side
    )
    if not cross_block_candidates.isEmpty():
        texts = candidates.select("node", "text").join(cross_block_candidates, "node")
        merged_components = connected_components(
            _find_duplicate_edges(
                texts.withColumn("tile", F.explode("tiles")), verifier
            )
        )
        grouped = with_component(
            grouped.withColumnRenamed("component", "near"), merged_components, "near"
        )

    rows = lookup_join(
        sketches.drop("signature"),
        _find_group_representatives(nodes, grouped),
        ["digest"],
    )
    component_id = F.coalesce("first", "doc_id")
    is_representative = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    return rows.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_representative
    )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the unmodified rows whose `doc_id` is marked `kept` by `near_duplicate_groups`.

    Rows that share an id, including null, are all retained if any of them is marked `kept`.
    """
    keep_flags = groups.groupBy("doc_id").agg(F.max("kept").alias("kept"))
    ids_to_drop = broadcast_if_small(
        materialize(keep_flags.filter(~F.col("kept")).select("doc_id"))
    )
    return documents.join(
        ids_to_drop, documents["doc_id"].eqNullSafe(ids_to_drop["doc_id"]), "left_anti"
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _compute_signatures(
    documents: DataFrame, verifier: SequentialVerifier
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
            shingle_sets = ShingleSets(batch["text"], verifier.shingle_words)
            hashes = shingle_sets.signatures(verifier.n_hashes).ravel()
            signatures = to_binary_array(
                hashes, np.arange(len(batch) + 1) * verifier.n_hashes
            )
            key_columns = {name: batch[name] for name in ("doc_id", "digest")}
            yield pa.record_batch(
                key_columns
                | {"n_shingles": shingle_sets.sizes, "signature": signatures}
            )
        release_memory()

    texts = documents.select(
        F.col("doc_id").cast("long"), _text_digest(), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        sketch_batches, "doc_id long, digest binary, n_shingles long, signature binary"
    )


def _find_candidate_buckets(nodes: DataFrame, n_bands: int) -> DataFrame:
    """Return each `node` of every multi-node LSH `bucket`, with the bucket's `lowest` node id."""
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * BAND_HASHES + 1, BAND_HASHES)
        )
        for band in range(n_bands)
    )
    entries = nodes.select("node", F.explode(F.array(*band_hashes)).alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        F.min("node").alias("lowest"), F.count("*").alias("n")
    )
    shared_buckets = materialize(sizes.filter(F.col("n") > 1).drop("n"))
    # Spark splits skewed join keys when the join result is written directly, as here and below.
    filtered = apply_bloom_filter(
        entries, build_bloom_filter(shared_buckets.select("bucket")), ["bucket"]
    )
    return materialize(filtered.join(shared_buckets, "bucket"))


def _assign_blocks(
    nodes: DataFrame, buckets: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each candidate node a primary `block` and a replica block, `visited` (often equal)."""
    families = buckets.groupBy("node").agg(F.min("lowest").alias("family"))
    weight = F.col("n_shingles") + _WEIGHT_OF_A_TEXT
    members, total_weight = materialize_with_metric(
        nodes.join(families, "node"), F.sum(weight)
    )
    family_sizes = members.groupBy("family").agg(
        (F.sum(weight) / block_shingles).alias("blocks")
    )
    large_families = materialize(family_sizes.filter(F.col("blocks") > 1 / 4))

    def hash_to_block(seed: int) -> Column:
        pooled_block = F.pmod(
            F.xxhash64("family"), F.lit((total_weight or 0) // block_shingles + 1)
        )
        salt = F.pmod(F.xxhash64("node", F.lit(seed)), F.ceil("blocks"))
        return F.when(F.isnull("blocks"), pooled_block).otherwise(
            F.xxhash64("family", salt)
        )

    is_replicated = (
        F.pmod(F.xxhash64("node"), F.lit(block_shingles)) < _VISITORS_PER_BLOCK * weight
    )
    block_columns = {
        "block": hash_to_block(0),
        "visited": F.when(is_replicated, hash_to_block(1)).otherwise(hash_to_block(0)),
    }
    assignments = lookup_join(members, large_families, ["family"]).withColumns(
        block_columns
    )
    return assignments.select(
        "node", "digest", "n_shingles", "signature", *block_columns
    )


def _join_texts(assignments: DataFrame, documents: DataFrame) -> DataFrame:
    """Join candidate nodes to their texts, Bloom-filtering and deduplicating the texts map-side."""
    texts = documents.select(_text_digest(), sanitize_text().alias("text"))
    filtered = apply_bloom_filter(
        texts, build_bloom_filter(assignments.select("digest")), ["digest"]
    ).dropDuplicates(["digest"])
    return materialize(filtered.join(assignments.hint("merge"), "digest"))


def _find_duplicate_edges(texts: DataFrame, verifier: SequentialVerifier) -> DataFrame:
    """Return edges (`a`, `b`) between the `component`s of near-duplicate texts in each `tile`."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = verifier.spanning_links(
            tile["text"].combine_chunks(), tile["component"].to_numpy()
        )
        release_memory()
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    partitioned = texts.select("tile", "component", "text").repartition(
        shuffle_partitions(texts), "tile"
    )
    return partitioned.groupBy("tile").applyInArrow(find_tile_edges, "a long, b long")


def _meetings_across_blocks(
    buckets: DataFrame, grouped: DataFrame, verifier: SequentialVerifier, tile_side: int
) -> DataFrame:
    """Return each `node` that may have a cross-block edge, with its `component` and `tiles` to check.

    Each bucket is hash-partitioned into chunks, which are compared pairwise. The largest component
    gets its own chunks, which do not need to be compared with each other.
    """
    members = materialize(
        buckets.join(grouped.select("node", "block", "component"), "node")
    )
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "n").alias("largest"),
        F.ceil(F.max("n") / tile_side).alias("large_lots"),
        F.ceil((F.sum("n") - F.max("n")) / tile_side).alias("lots"),
        (F.min("low") < F.max("high")).alias("spans_blocks"),
    )
    unresolved_buckets = materialize(
        bucket_stats.filter(F.col("spans_blocks") & (F.col("lots") > 0))
    )

    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    n_chunks = F.col("lots")
    n_largest_chunks = F.col("large_lots")
    chunk = F.when(
        in_largest, n_chunks + F.pmod(node_hash, n_largest_chunks)
    ).otherwise(F.pmod(node_hash, n_chunks))
    last_chunk = F.when(in_largest, n_chunks).otherwise(n_chunks + n_largest_chunks) - 1
    pair_keys = F.transform(
        F.array_remove(F.sequence(F.lit(0), last_chunk), chunk),
        lambda other: F.xxhash64(
            "bucket", F.least(chunk, other), F.greatest(chunk, other)
        ),
    )
    member = F.struct("node", "block", "component", "n_shingles", "signature")
    candidates = (
        members.join(unresolved_buckets, "bucket")
        .select("node", pair_keys.alias("pairings"))
        .join(grouped, "node")
        .select(F.explode("pairings").alias("pairing"), member.alias("member"))
        .repartition(shuffle_partitions(buckets), "pairing")
        .groupBy("pairing")
        .agg(F.collect_list("member").alias("members"))
        .mapInArrow(
            lambda batches: _filter_candidates_by_signature(batches, verifier),
            "tile long, nodes array<long>",
        )
    )
    # A tile is a pair of blocks, so its node count is bounded by their combined size.
    nodes = F.array_distinct(F.flatten(F.collect_list("nodes")))
    tile_nodes = (
        candidates.groupBy("tile")
        .agg(nodes.alias("nodes"))
        .select("tile", F.explode("nodes"))
    )
    tiles_by_node = (
        tile_nodes.toDF("tile", "node")
        .groupBy("node")
        .agg(F.collect_list("tile").alias("tiles"))
    )
    return materialize(tiles_by_node.join(grouped.select("node", "component"), "node"))


def _filter_candidates_by_signature(
    batches: Iterator[pa.RecordBatch], verifier: SequentialVerifier
) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, yield the nodes of cross-block pairs that pass the signature filter."""
    for batch in iter_sliced_batches(batches, "members", _MEMBERS_AT_ONCE):
        bounds = get_row_bounds(batch["members"])
        *columns, signatures = batch["members"].flatten().flatten()
        nodes, blocks, components, sizes = (column.to_numpy() for column in columns)
        signatures = flat_bytes(signatures)[0].reshape(len(nodes), -1)
        block_ids, block_indices = np.unique(blocks, return_inverse=True)
        pair_counts = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            1, len(nodes) + 1
        )
        candidate_keys = []
        for row_slice in iter_row_slices(
            lengths_to_bounds(pair_counts), _PAIRS_AT_ONCE
        ):
            rows = np.arange(row_slice.start, row_slice.stop)
            left = np.repeat(rows, pair_counts[row_slice])
            right = expand_ranges(rows + 1, pair_counts[row_slice])
            is_unresolved = (components[left] != components[right]) & (
                blocks[left] != blocks[right]
            )
            left, right = verifier.survivors(
                signatures, sizes, left[is_unresolved], right[is_unresolved]
            )
            packed_keys = (
                left << 32 | block_indices[right],
                right << 32 | block_indices[left],
            )
            candidate_keys.append(_sorted_unique(packed_keys))
        rows, other_blocks = np.divmod(_sorted_unique(candidate_keys), 1 << 32)
        tiles = (mix64(blocks[rows]) + mix64(block_ids[other_blocks])).view(np.int64)
        by_tile = pa.table({"tile": tiles, "node": nodes[rows]}).group_by(
            "tile", use_threads=False
        )
        tile_nodes = by_tile.aggregate([("node", "distinct")]).select(
            ["tile", "node_distinct"]
        )
        yield from tile_nodes.rename_columns(["tile", "nodes"]).to_batches()


def _sorted_unique(arrays: Sequence[np.ndarray]) -> np.ndarray:
    ordered = np.sort(np.concatenate(arrays))
    return ordered[find_run_bounds(ordered)[:-1]]


def _find_group_representatives(nodes: DataFrame, grouped: DataFrame) -> DataFrame:
    """Map each duplicated or candidate `digest` to `first`, the minimum `doc_id` in its group."""
    members = materialize(
        nodes.join(grouped.select("node", "component"), "node", "left")
        .filter(F.isnotnull("component") | (F.col("n_rows") > 1))
        .select("digest", "first", F.coalesce("component", "node").alias("component"))
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    return materialize(
        members.drop("first").join(representatives, "component").drop("component")
    )
