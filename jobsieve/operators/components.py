"""Distributed connected components for graphs too large for a single task.

Each task merges the edges in its partition into local components, each labeled with one of its
nodes. A node with several labels links those labels, producing a smaller graph that is contracted
in turn until no edges remain. Labels are chosen by a hash that is reseeded on every iteration, so
even a single long chain shrinks by a constant factor each time.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.operators.joins import lookup_join
from jobsieve.sources.scratch import materialize

# Approximate number of edges a task processes at once, regardless of partition size.
MAX_EDGES_IN_MEMORY = 1_000_000


def link_by_shared_value(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Compute `connected_components`, linking nodes that share a non-null `key_col` value."""
    df = df.filter(F.isnotnull(key_col))
    return connected_components(
        _star_edges(df, _find_hubs(df, node_col, key_col), node_col, key_col)
    )


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`.

    The result is materialized. Each label is a member of its component and may vary between runs.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    label_history = []
    for seed in count():
        # Rebalancing colocates edges that share an endpoint but splits partitions skewed by a hub.
        labels = (
            edges.hint("rebalance", "a")
            .select(
                "a",
                "b",
                *(F.xxhash64(col, F.lit(seed)).alias(f"rank_{col}") for col in "ab"),
            )
            .mapInArrow(
                lambda batches: _label_local_components(batches, edges_in_memory),
                f"node {node_type}, component {node_type}",
            )
        )
        label_history.append(materialize(labels))
        hubs = _find_hubs(label_history[-1], "component", "node")
        if hubs.isEmpty():
            break
        edges = _star_edges(label_history[-1], hubs, "component", "node")

    components = materialize(label_history.pop().distinct())
    for labels in reversed(label_history):
        min_labels = labels.groupBy("node").agg(F.min("component").alias("name"))
        components = materialize(
            with_component(min_labels, components, "name").drop("name")
        )
    return components


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the `component` of each node in `node_col`. An isolated node is its own component."""
    joined = lookup_join(df, components.toDF(node_col, "component"), [node_col])
    return joined.withColumn("component", F.coalesce("component", node_col))


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node index with the lowest index in its component, within a single task."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_hubs(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Return the keys shared by multiple nodes, each with its smallest node as the hub `a`."""
    bounds = df.groupBy(key_col).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("largest")
    )
    return materialize(bounds.filter(F.col("a") != F.col("largest")).drop("largest"))


def _star_edges(
    df: DataFrame, hubs: DataFrame, node_col: str, key_col: str
) -> DataFrame:
    """Link nodes that share a key to its hub, producing n - 1 edges instead of all pairs."""
    joined = lookup_join(df, hubs, [key_col])
    return (
        joined.filter(F.col("a") != F.col(node_col))
        .select("a", F.col(node_col).alias("b"))
        .distinct()
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            n_buffered += buffer[-1].num_rows
            if n_buffered >= chunk_size:
                yield _contract_edges(pa.concat_batches(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node in its component within this batch."""
    ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
    endpoints = pa.concat_arrays([edges["a"], edges["b"]])
    rank_order = np.argsort(ranks)
    encoded = endpoints.take(rank_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[rank_order] = encoded.indices
    nodes = encoded.dictionary
    root = label_components(len(nodes), *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "component": nodes.take(root)})
