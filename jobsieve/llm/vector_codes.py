"""Compress embeddings to a few bytes each using product quantization.

Each vector is scaled to integers and split into equal-length subvectors. Each subvector is replaced
by the index of the nearest centroid in its codebook, found using `orchard`. Codebooks are trained
on all vectors. Tasks emit only per-centroid sums and counts, so vectors are never shuffled. Integer
arithmetic keeps the results independent of row order and partitioning.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.batches import (
    apply_kernel,
    to_binary_array,
    flat_bytes,
    to_list_array,
    iter_sliced_batches,
    to_struct_array,
)
from jobsieve.llm.orchard import NeighbourLists
from jobsieve.operators.ranking import count_by

MAX_ENTRIES = 256

_COMPONENTS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks.

    `entries` holds the integer centroids, with shape (n_parts, n_entries, subvector width).
    """

    entries: np.ndarray
    dimension: int
    scale: int

    def parts_of(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into scaled integer subvectors with shape (n_parts, n_vectors, width).

        Trailing subvectors are zero-padded as needed.
        """
        n_parts, _, width = self.entries.shape
        components = vectors.flatten().to_numpy().reshape(len(vectors), self.dimension)
        max_abs = float(np.abs(components).max(initial=0))
        if 2 * (self.scale * max_abs + 1) * math.sqrt(self.dimension) >= math.sqrt(
            2**63
        ):
            raise ValueError(
                f"a component of {max_abs} needs a smaller scale for 64-bit errors"
            )
        padded = np.zeros((len(vectors), n_parts * width), np.int64)
        padded[:, : self.dimension] = np.floor(self.scale * components)
        return np.ascontiguousarray(
            padded.reshape(len(vectors), n_parts, width).swapaxes(0, 1)
        )

    def sha256(self) -> str:
        """Hash the centroid components as comma-separated decimals, for storing with the codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()


def learn_codebooks(
    embeddings: DataFrame,
    n_parts: int = 4,
    n_entries: int = MAX_ENTRIES,
    iterations: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train codebooks with k-means (Lloyd's algorithm) on floor(`scale` * x).

    Centroids are initialized from the vectors with the smallest `vec_id`s, nulls last. Each
    iteration moves a centroid to the floored mean of its assigned subvectors. Centroids of empty
    clusters are unchanged.

    Rows are skipped if their `embedding` is null, is empty, has a null or non-finite component, or
    differs from the most common dimension. Rows are not deduplicated. With fewer than `n_entries`
    vectors, the codebooks are smaller or empty. A component large enough for squared distances to
    overflow 64 bits raises an error.
    """
    if not 1 <= n_entries <= MAX_ENTRIES or n_parts < 1:
        raise ValueError(
            f"a code needs at least one part, and 1 to {MAX_ENTRIES} entries for each"
        )
    dimension_counts = count_by(
        embeddings.filter(_is_finite()), F.size("embedding").alias("dimension")
    )
    dimension, _ = dimension_counts.orderBy(F.desc("n"), "dimension").first() or (0, 0)
    vectors = embeddings.filter(_is_encodable(dimension)).select(
        "vec_id", _vector().alias("vector")
    )
    seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").take(n_entries)
    empty_codebooks = Codebooks(
        np.empty((n_parts, 0, -(-dimension // n_parts)), np.int64), dimension, scale
    )
    initial_centroids = empty_codebooks.parts_of(
        pa.array([row.vector for row in seeds], pa.list_(pa.float64()))
    )
    codebooks = replace(empty_codebooks, entries=initial_centroids)
    for _ in range(iterations if seeds else 0):
        codebooks = _update_centroids(codebooks, vectors.select("vector"))
    return codebooks


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Quantize embeddings, returning `row` (a struct of the other columns), `code` and `error`.

    `code` has one byte per subvector, and `error` is the squared quantization error in scaled
    integer units. Ties go to the lower centroid index. Rows that `learn_codebooks` would skip are
    dropped. All other rows are encoded regardless of their id, and empty input returns no rows.
    """

    def encode(vectors: pa.ListArray) -> pa.StructArray:
        subspaces = zip(codebooks.entries, codebooks.parts_of(vectors))
        matches = [
            NeighbourLists(centroids).nearest(subvectors)
            for centroids, subvectors in subspaces
        ]
        codes = np.column_stack([match.entries for match in matches]).astype(np.uint8)
        return to_struct_array(
            code=to_binary_array(
                codes.ravel(), np.arange(len(vectors) + 1) * len(matches)
            ),
            error=sum(match.distances for match in matches),
        )

    encoded = apply_kernel(
        encode, "code binary, error long", _vector(), limit=_COMPONENTS_PER_CHUNK
    )
    return (
        embeddings.filter(_is_encodable(codebooks.dimension))
        .select(
            F.struct("*").dropFields("embedding").alias("row"), encoded.alias("coded")
        )
        .select("row", "coded.*")
    )


def decode(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, at the original scale. Null decodes to an empty array."""
    n_parts, _, width = codebooks.entries.shape

    def reconstruct_vectors(codes: pa.Array) -> pa.ListArray:
        indexes, bounds = flat_bytes(codes)
        indexes = indexes.reshape(-1, n_parts)
        subvectors = codebooks.entries[np.arange(n_parts), indexes]
        scaled_vectors = subvectors.reshape(len(indexes), n_parts * width)[
            :, : codebooks.dimension
        ]
        # Components were floored during scaling, so use the midpoint of each quantization bin.
        components = (scaled_vectors.ravel() + 0.5) / codebooks.scale
        return to_list_array(components, bounds // n_parts * codebooks.dimension)

    limit = _COMPONENTS_PER_CHUNK // max(width, 1)
    return apply_kernel(
        reconstruct_vectors, "array<double>", F.coalesce(code, F.lit(b"")), limit=limit
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    n_parts, n_entries, width = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the component sums and count of each centroid's subvectors, in sparse form."""
        neighbour_lists = list(map(NeighbourLists, codebooks.entries))
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in iter_sliced_batches(batches, "vector", _COMPONENTS_PER_CHUNK):
            for subspace_sums, search_index, subvectors in zip(
                sums, neighbour_lists, codebooks.parts_of(batch["vector"])
            ):
                with_counts = np.pad(subvectors, ((0, 0), (0, 1)), constant_values=1)
                np.add.at(
                    subspace_sums, search_index.nearest(subvectors).entries, with_counts
                )
        nonzero_indexes = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indexes, "sum": sums.take(nonzero_indexes)}
        )

    sparse_totals = (
        vectors.mapInArrow(aggregate_partition, "cell long, sum long")
        .groupBy("cell")
        .sum("sum")
        .toArrow()
    )
    totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
    totals.put(*(column.to_numpy() for column in sparse_totals.columns))
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=means)


def _vector() -> Column:
    return F.col("embedding").cast("array<double>")


def _is_finite() -> Column:
    return (F.size("embedding") > 0) & F.forall(
        _vector(), lambda x: F.abs(x) < math.inf
    )


def _is_encodable(dimension: int) -> Column:
    return (F.size("embedding") == dimension) & _is_finite()
