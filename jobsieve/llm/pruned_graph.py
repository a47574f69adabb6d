"""A Vamana-style proximity graph with robust pruning, built over one shard of vectors.

Each node's adjacency list is one row of a matrix, padded with the node count as a sentinel.
Searching and pruning are vectorized over batches.
"""

from typing import NamedTuple

import numpy as np

from jobsieve.llm.batches import expand_ranges, find_run_bounds

_BATCH_SIZE = 256

# Searches start from the nodes that were inserted first.
_ENTRY_NODES = 16

# A beam entry packs a float32 distance, a node id and an "expanded" flag in the lowest bit.
_NO_ENTRY = np.iinfo(np.int64).max


class GraphSettings(NamedTuple):
    # Maximum out-degree after pruning. Reverse edges may add 50% more before the next pruning.
    degree: int = 32
    build_beam: int = 48
    # Prune an edge if a selected neighbour is closer to its target than its source is, by this factor.
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build adjacency lists for float32 vectors given in random order. Every node is reachable."""
    n_nodes = len(vectors)
    edges = np.full((n_nodes, settings.degree * 3 // 2), n_nodes, np.int32)
    n_inserted = 1
    while n_inserted < n_nodes:
        nodes = np.arange(
            n_inserted, min(n_nodes, n_inserted + min(n_inserted, _BATCH_SIZE))
        )
        entry_nodes = np.arange(min(n_inserted, _ENTRY_NODES))
        _, expanded = _expand_beams(
            vectors, edges, entry_nodes, vectors[nodes], settings.build_beam
        )
        edges[nodes, : settings.degree] = robust_prune(
            vectors, nodes, expanded, settings
        )
        _add_reverse_edges(vectors, edges, nodes, settings)
        n_inserted += len(nodes)
    # Pruning may remove a node's last incoming edge, so add a cycle to keep all nodes reachable.
    successors = np.roll(np.arange(n_nodes, dtype=np.int32), -1)[:, None]
    return np.hstack([np.where(edges == successors, n_nodes, edges), successors])


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the `width` nearest nodes found per query (all, if fewer exist), nearest first."""
    entry_nodes, width = np.arange(min(len(vectors), _ENTRY_NODES)), min(
        width, len(vectors)
    )
    batches = np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE))
    return np.vstack(
        [
            _expand_beams(vectors, edges, entry_nodes, batch, width)[0]
            for batch in batches
        ]
    )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's nearest candidates, skipping any occluded by a closer selected one."""
    n_nodes = len(vectors)
    deltas = vectors.take(candidates, axis=0, mode="clip") - vectors[nodes, None]
    distances = np.einsum("ijk,ijk->ij", deltas, deltas)
    rows = np.arange(len(nodes))[:, None]
    order = np.argsort(distances, axis=1)
    candidates = candidates[rows, order]
    distances = distances[rows, order]
    deltas = deltas[rows, order]
    pairwise_distances = (
        distances[:, :, None] + distances[:, None] - 2 * (deltas @ deltas.mT)
    )
    keep_mask = settings.alpha**2 * pairwise_distances > distances[:, None]

    is_eligible = (candidates < n_nodes) & (candidates != nodes[:, None])
    neighbours = np.full((len(nodes), settings.degree), n_nodes)
    degrees = np.zeros(len(nodes), int)
    for column in range(candidates.shape[1]):
        selected_rows = np.flatnonzero(
            is_eligible[:, column] & (degrees < settings.degree)
        )
        neighbours[selected_rows, degrees[selected_rows]] = candidates[
            selected_rows, column
        ]
        degrees[selected_rows] += 1
        is_eligible[selected_rows] &= keep_mask[selected_rows, column]
    return neighbours


def _expand_beams(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-first search until all beams are fully expanded. Return beams and expanded nodes."""
    n_nodes = len(vectors)
    seen = np.zeros((len(queries), n_nodes + 1), bool)
    seen[:, n_nodes] = True
    beams = np.full((len(queries), width), _NO_ENTRY)
    active = np.arange(len(queries))
    candidates = np.tile(entry_nodes, (len(queries), 1))
    expanded = []
    while len(active):
        rows, columns = np.nonzero(~seen[active[:, None], candidates])
        query_indices = active[rows]
        nodes = candidates[rows, columns]
        seen[query_indices, nodes] = True
        deltas = vectors.take(nodes, axis=0) - queries.take(query_indices, axis=0)
        distance_bits = (
            np.einsum("ij,ij->i", deltas, deltas).view(np.int32).astype(np.int64)
        )
        new_entries = np.full(candidates.shape, _NO_ENTRY)
        new_entries[rows, columns] = distance_bits << 32 | nodes << 1
        beams[active] = merged = np.sort(
            np.hstack([beams[active], new_entries]), axis=1
        )[:, :width]

        is_unexpanded = merged & 1 == 0
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = is_unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, nearest] |= 1
        expanded.append(np.full(len(queries), n_nodes))
        expanded[-1][active] = _decode_node_ids(beams[active, nearest])
        candidates = edges[expanded[-1][active]]
    return np.minimum(_decode_node_ids(beams), n_nodes), np.column_stack(expanded)


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFFFFFF) >> 1


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    n_nodes, edge_capacity = edges.shape
    rows, columns = np.nonzero(edges[nodes] < n_nodes)
    edge_targets = edges[nodes[rows], columns]
    order = np.argsort(edge_targets, kind="stable")
    run_bounds = find_run_bounds(edge_targets[order])
    targets = edge_targets[order[run_bounds[:-1]]]
    counts = np.diff(run_bounds)

    incoming = np.full((len(targets), counts.max()), n_nodes, np.int32)
    incoming.flat[expand_ranges(np.arange(len(targets)) * counts.max(), counts)] = (
        nodes[rows[order]]
    )
    merged_edges = np.sort(np.hstack([edges[targets], incoming]), axis=1)
    edges[targets] = merged_edges[:, :edge_capacity]

    degrees = (merged_edges < n_nodes).sum(axis=1)
    overflow_rows = np.flatnonzero(degrees > edge_capacity)
    overflow_rows = overflow_rows[np.argsort(degrees[overflow_rows])]
    for start in range(0, len(overflow_rows), _BATCH_SIZE // 4):
        batch = overflow_rows[start : start + _BATCH_SIZE // 4]
        neighbours = robust_prune(
            vectors, targets[batch], merged_edges[batch, : degrees[batch[-1]]], settings
        )
        edges[targets[batch]] = n_nodes
        edges[targets[batch], : settings.degree] = neighbours
