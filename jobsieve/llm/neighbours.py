"""Approximate nearest neighbour search by Euclidean distance, using a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause
skew. Each shard is one row of the index, with its own `pruned_graph`.

Every query searches every shard. A task holds one block of queries with their running top-k results
and streams the shards from storage, which avoids a shuffle per (query, shard) pair. If there are
too few blocks to saturate the cluster, each is replicated to several tasks that split the shards.
"""

from collections.abc import Callable, Iterator
from itertools import repeat
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.llm.batches import lengths_to_bounds, expand_ranges
from jobsieve.llm.pruned_graph import GraphSettings, beam_search, build_graph
from jobsieve.llm.task_files import open_file
from jobsieve.operators.joins import shuffle_partitions
from jobsieve.sources.scratch import materialize

# Duplicate vectors share a node. `ids` holds row ids ordered by node, `copies` the count per node.
_INDEX_SCHEMA = (
    "dimension int, shard int, vectors binary, edges binary, ids binary, copies binary"
)

# Approximate size limit for the vectors in one shard or one query block.
_VECTOR_BYTES = 16 << 20


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one double-precision `embedding` per `vec_id`. Other columns are ignored.

    Rows are dropped if their id is null, or their vector is null, empty, zero, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return (
        embeddings.filter(
            F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index the output of `get_valid_vectors`, one row per shard. Save it for repeated searches."""
    n_shards = _count_required_partitions(embeddings, shard_rows)

    def build_shard(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        vectors, node_ids = np.unique(
            _to_matrix(rows["embedding"]), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(vectors))
        vectors = vectors[order]
        node_ids = np.argsort(order)[node_ids]
        arrays = {
            "vectors": vectors,
            "edges": build_graph(_normalize_to_float32(vectors, vectors), settings),
            "ids": ids[np.lexsort([ids, node_ids])],
            "copies": np.bincount(node_ids),
        }
        key = {name: rows[name][:1] for name in ("dimension", "shard")}
        return pa.table(
            key | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    sharded_df = _assign_partitions(embeddings, "shard", n_shards).repartitionById(
        n_shards, "shard"
    )
    return sharded_df.groupBy("shard", "dimension").applyInArrow(
        build_shard, _INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 96,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the approximate top `k` per valid query: `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact distance in double precision. Ties go to the smaller id. Results exclude
    the query's own id and vectors of a different dimension. A query returns fewer rows, or none, if
    there are fewer than `k` candidates. The result is empty if either input is empty.
    """

    def get_beam_candidates(
        vectors: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        points = _normalize_to_float32(vectors, vectors)
        query_vectors = _normalize_to_float32(query_vectors, vectors)
        return iter(beam_search(points, edges, query_vectors, max(beam_width, k + 1)))

    return _search_index(index, queries, k, block_rows, get_beam_candidates)


def measure_recall(
    results: DataFrame, index: DataFrame, queries: DataFrame, k: int = 10
) -> float:
    """Compute recall@k against an exact search. This scans all vectors for each query."""

    def get_all_nodes(vectors: np.ndarray, *_: np.ndarray) -> Iterator[np.ndarray]:
        return repeat(np.arange(len(vectors)))

    exact_df = _search_index(index, queries, k, 2048, get_all_nodes)
    hits_df = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    recall_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left").agg(
        F.avg(F.zeroifnull("hit"))
    )
    return recall_df.fillna(1.0).first()[0]


def _search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    get_candidates: Callable[..., Iterator[np.ndarray]],
) -> DataFrame:
    files = sorted(map(unquote, materialize(index, rows_per_file=1).inputFiles()))
    n_blocks = _count_required_partitions(queries, block_rows)
    n_tasks = max(
        shuffle_partitions(queries),
        queries.sparkSession.sparkContext.defaultParallelism,
    )
    tasks_per_block = max(1, min(len(files), n_tasks // n_blocks))

    def search_block(block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        query_vectors = _to_matrix(block["embedding"])
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(block)
        for shard in _read_shards(
            files[block["task"][0].as_py() % tasks_per_block :: tasks_per_block]
        ):
            if shard["dimension"].as_py() == query_vectors.shape[1]:
                shard_results = _search_shard(
                    shard, query_vectors, k + 1, get_candidates
                )
                top_k = [
                    _merged(*args, k) for args in zip(query_ids, top_k, shard_results)
                ]
        ids, scores = zip(*top_k)
        return pa.table(
            {
                "query_id": np.repeat(query_ids, list(map(len, ids))),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    first_task = F.col("block") * tasks_per_block
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        _assign_partitions(queries, "block", n_blocks)
        .withColumn(
            "task", F.explode(F.sequence(first_task, first_task + tasks_per_block - 1))
        )
        .repartitionById(n_blocks * tasks_per_block, "task")
        .groupBy("task", "dimension")
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _read_shards(files: list[str]) -> Iterator[pa.StructScalar]:
    for path in files:
        with open_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(
                batch_size=1, use_threads=False
            ):
                yield from batch.to_struct_array()


def _search_shard(
    shard: pa.StructScalar,
    query_vectors: np.ndarray,
    max_ids_per_node: int,
    get_candidates: Callable[..., Iterator[np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate ids and their exact distances for each query."""

    def read_array(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(shard[name].as_py(), dtype)

    ids = read_array("ids", np.int64)
    id_counts = read_array("copies", np.int64)
    vectors = read_array("vectors", np.float64).reshape(len(id_counts), -1)
    edges = read_array("edges", np.int32).reshape(len(id_counts), -1)
    # Duplicate vectors tie on distance, so only a node's first few ids can be in the top k.
    id_offsets = lengths_to_bounds(id_counts)
    id_counts = np.minimum(id_counts, max_ids_per_node)
    for query, nodes in zip(
        query_vectors, get_candidates(vectors, edges, query_vectors)
    ):
        distances = np.linalg.norm(vectors[nodes] - query, axis=1)
        yield ids[expand_ranges(id_offsets[nodes], id_counts[nodes])], np.repeat(
            distances, id_counts[nodes]
        )


def _merged(
    query_id: int, top_k: tuple, candidates: tuple, k: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, distances = map(np.concatenate, zip(top_k, candidates))
    order = np.lexsort([ids, distances])
    order = order[ids[order] != query_id][:k]
    return ids[order], distances[order]


def _count_required_partitions(embeddings: DataFrame, max_rows: int) -> int:
    n_rows, n_components = embeddings.agg(
        F.count("*"), F.sum(F.array_size("embedding"))
    ).first()
    return max(1, -(-n_rows // max_rows), -(-8 * (n_components or 0) // _VECTOR_BYTES))


def _assign_partitions(
    embeddings: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    return get_valid_vectors(embeddings).withColumns(
        {"dimension": F.size("embedding"), partition_col: partition_id}
    )


def _to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _normalize_to_float32(points: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Centre and scale points relative to the shard, so float32 preserves distance ordering."""
    centre = np.median(shard_vectors, axis=0)
    scale = np.median(np.abs(shard_vectors - centre).max(axis=1)) or 1.0
    return np.clip((points - centre) / scale, -1e15, 1e15).astype(np.float32)
