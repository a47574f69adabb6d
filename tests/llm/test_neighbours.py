import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from jobsieve.llm import queries
from jobsieve.llm.neighbours import build_index, measure_recall, search
from jobsieve.llm.pruned_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from jobsieve.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_exchange_columns, read_rows, recorded_work

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def create_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def compute_recall(results_df, vectors: dict[int, list[float]], query_ids) -> float:
    """Return recall@10, asserting that scores are exact distances and ranks are ordered by score."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(results_df.collect(), key=lambda row: row.rank):
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
        assert (
            row.rank == len(neighbours_by_query[row.query_id])
            and row.vec_id != row.query_id
        )
    assert sorted(neighbours_by_query) == sorted(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == 10
        candidate_ids = vectors.keys() - {query_id}
        exact = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )
        hits += len(
            {vec_id for _, vec_id in exact[:10]} & {vec_id for _, vec_id in neighbours}
        )
    return hits / (10 * len(neighbours_by_query))


def test_pruning_keeps_diverse_edges_and_larger_alpha_keeps_longer_edges():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [0, 1.5], [8, 0]], np.float32)

    def prune(alpha):
        settings = GraphSettings(degree=4, alpha=alpha)
        return robust_prune(
            points, np.array([0]), np.array([[4, 0, 3, 2, 5, 1]]), settings
        )

    assert (prune(1.0).tolist(), prune(1.2).tolist()) == (
        [[1, 3, 5, 5]],
        [[1, 3, 4, 5]],
    )


def test_graph_has_no_duplicate_edges():
    points = np.random.default_rng(0).normal(size=(40, 4)).astype(np.float32)
    for edges in build_graph(points, GraphSettings()):
        assert len(set(edges[edges < 40])) == (edges < 40).sum()


@pytest.mark.parametrize("size", [1, 2, 300])
def test_wide_beam_search_reaches_every_node(size):
    points = np.random.default_rng(0).standard_cauchy((size, 8)).astype(np.float32)
    edges = build_graph(points, GraphSettings(degree=2, build_beam=4))
    assert sorted(beam_search(points, edges, points[:1], 1000)[0]) == list(range(size))


def test_recall_across_shards_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4500, 32)) + 2 * rng.normal(size=(9, 32)).repeat(
        500, axis=0
    )
    points[::3] = points[0] + 1e-4 * rng.normal(size=(1500, 32))
    points[1::7] = points[1]
    vectors = dict(enumerate((points + 1e6).tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    index_df = materialize(build_index(embeddings_df, shard_rows=1500))
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    results_df = materialize(search(index_df, queries_df, block_rows=20))
    recall = compute_recall(results_df, vectors, range(0, 4500, 100))
    assert index_df.count() == 3 and recall >= 0.95
    assert measure_recall(results_df, index_df, queries_df) == pytest.approx(recall)


def test_search_does_not_shuffle_index_shards(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(600, 4)).tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    index_df = materialize(build_index(embeddings_df, shard_rows=25))
    with recorded_work(spark) as (_, plans):
        results_df = search(
            index_df, embeddings_df.filter("vec_id % 10 = 0"), block_rows=20
        )
        assert compute_recall(results_df, vectors, range(0, 600, 10)) == 1
    assert "embedding" in get_exchange_columns(
        plans
    ) and "vectors" not in get_exchange_columns(plans)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (3, [1.0, -1.0]),
        (3, [2.0, 0.0]),
    ]
    rows += [
        (-7, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (8, [1.0]),
        *enumerate(invalid_vectors, 20),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    results_df = search(
        materialize(build_index(embeddings_df, shard_rows=5)),
        embeddings_df.filter("vec_id % 2 = 0"),
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, -7, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(0, [1.0])])
    assert search(materialize(build_index(empty_df)), single_row_df).collect() == []
    assert search(materialize(build_index(single_row_df)), empty_df).collect() == []


def test_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(queries.nearest_neighbours(spark, data_dir), vectors, query_ids)
        >= 0.95
    )
