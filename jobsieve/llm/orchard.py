"""Orchard's algorithm for nearest codebook entry search, exact for integer points.

Each entry has a list of all other entries sorted by distance. A search scans the list of its
current best entry and switches lists whenever it finds a closer one. By the triangle inequality,
it can stop at the first entry that is more than twice as far from the best entry as the point is.
"""

from typing import NamedTuple

import numpy as np

# Number of points per vectorized batch, and number of list positions scanned per iteration.
_POINT_BATCH_SIZE = 512
_STRIDE = 16

_MAX_DISTANCE = np.iinfo(np.int64).max
_MAX_EXACT_FLOAT32_INT = 1 << 24


class NearestEntries(NamedTuple):
    """The nearest entry, its squared distance and the number of entries visited, per point."""

    entries: np.ndarray
    distances: np.ndarray
    n_visited: np.ndarray


class NeighbourLists:
    """Sorted neighbour lists for a codebook whose `entries` are the rows of an integer matrix."""

    def __init__(self, entries: np.ndarray) -> None:
        n_entries = len(entries)
        distances = np.stack([_squared_norms(entries - entry) for entry in entries])
        order = np.argsort(distances, axis=1, kind="stable")
        # A point must visit a neighbour if its squared distance to the entry is at least this.
        radii = -(-np.take_along_axis(distances, order, axis=1) // 4)
        padding = (0, 0), (0, -n_entries % _STRIDE + _STRIDE)
        self._entries = entries
        self._neighbours = np.pad(order, padding).reshape(n_entries, -1, _STRIDE)
        self._radii = np.pad(radii, padding, constant_values=_MAX_DISTANCE).reshape(
            n_entries, -1, _STRIDE
        )
        self._widest_axis = np.ptp(entries, axis=0).argmax()
        self._along_axis = np.argsort(entries[:, self._widest_axis])

    def nearest(self, points: np.ndarray) -> NearestEntries:
        """Find the nearest entry for each point, breaking ties by lowest index."""
        entries = self._entries
        max_squared_norm = max(
            _squared_norms(matrix).max(initial=0) for matrix in (points, entries)
        )
        if 4 * max_squared_norm < _MAX_EXACT_FLOAT32_INT:
            points, entries = points.astype(np.float32), entries.astype(np.float32)
        batches = np.split(
            points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE)
        )
        return NearestEntries(
            *map(
                np.concatenate, zip(*(self._walk(batch, entries) for batch in batches))
            )
        )

    def _walk(self, points: np.ndarray, entries: np.ndarray) -> NearestEntries:
        n_entries = len(entries)
        active = np.arange(len(points))
        best_ids = self._first_guess(points)
        best_distances = _squared_norms(points - entries[best_ids]).astype(np.int64)
        steps = np.zeros(len(points), int)
        visited = np.zeros(len(points) * n_entries, bool)
        visited[active * n_entries + best_ids] = True
        while len(
            active := active[
                self._radii[best_ids[active], steps[active], 0]
                <= best_distances[active]
            ]
        ):
            cursor = (best_ids[active], steps[active])
            active_distances = best_distances[active]
            neighbours = self._neighbours[cursor]
            flat_indices = neighbours + n_entries * active[:, None]
            to_visit = np.flatnonzero(
                (self._radii[cursor] <= active_distances[:, None])
                & ~visited.take(flat_indices)
            )
            visited[flat_indices.take(to_visit)] = True
            steps[active] += 1

            point_ids = active.take(to_visit // _STRIDE)
            candidates = neighbours.take(to_visit)
            deltas = points.take(point_ids, axis=0)
            deltas -= entries.take(candidates, axis=0)
            distances = _squared_norms(deltas).astype(np.int64)
            selected = np.flatnonzero(distances <= best_distances.take(point_ids))
            selected = selected[
                np.lexsort(
                    [candidates[selected], distances[selected], point_ids[selected]]
                )
            ]
            selected = selected[np.diff(point_ids[selected], prepend=-1) != 0]
            point_ids = point_ids[selected]
            candidates = candidates[selected]
            distances = distances[selected]
            is_better = (distances < best_distances[point_ids]) | (
                candidates < best_ids[point_ids]
            )
            improved = point_ids[is_better]
            best_ids[improved], best_distances[improved], steps[improved] = (
                candidates[is_better],
                distances[is_better],
                0,
            )
        return NearestEntries(
            best_ids,
            best_distances,
            np.count_nonzero(visited.reshape(-1, n_entries), axis=1),
        )

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Pick each point's initial entry by binary search along the codebook's widest axis."""
        coordinates = self._entries[self._along_axis, self._widest_axis]
        indices = np.searchsorted(coordinates, points[:, self._widest_axis])
        return self._along_axis.take(indices, mode="clip")


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
