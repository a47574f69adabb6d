import hashlib
import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsieve.llm import queries, queries_sql
from jobsieve.llm.orchard import NeighbourLists
from jobsieve.llm.vector_codes import decode, encode_vectors, learn_codebooks
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_exchange_columns,
    read_rows,
    recorded_work,
)

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=50
)


def make_embedding_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )


def create_embeddings_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(make_embedding_table(rows)).repartition(3)
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_codes(rows: list[dict]) -> list[dict]:
    def is_valid(vector) -> bool:
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    rows = sorted(
        (row for row in rows if is_valid(row["embedding"])), key=lambda r: r["vec_id"]
    )
    quantized = np.array(
        [[math.floor(1024 * x) for x in row["embedding"]] for row in rows]
    )
    codes, errors, components = [], 0, []
    for points in np.split(quantized, 4, axis=1):
        centroids = points[:256].copy()
        for _ in range(4):
            nearest = squared_distances(points, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codes.append(squared_distances(points, centroids).argmin(axis=1).tolist())
        errors += squared_distances(points, centroids).min(axis=1)
        components += map(str, centroids.ravel().tolist())
    error_by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row["label"]] += error
    return [
        {
            "vec_id": row["vec_id"],
            "code": bytes(code).hex(),
            "error": error,
            "label_error": error_by_label[row["label"]],
            "codebooks_sha256": hashlib.sha256(
                ",".join(components).encode()
            ).hexdigest(),
        }
        for row, error, *code in zip(rows, errors.tolist(), *codes)
    ]


@settings(max_examples=300, deadline=None)
@given(POINTS, POINTS, st.sampled_from([1, 10**8 + 1]))
def test_search_returns_nearest_centroid_with_lowest_index(centroids, points, scale):
    centroids = scale * np.array(centroids)
    points = scale * np.array(points)
    result = NeighbourLists(centroids).nearest(points)
    distances = squared_distances(points, centroids)
    assert result.entries.tolist() == distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == distances.min(axis=1).tolist()


def test_centroid_on_pruning_boundary_can_win_tie():
    for centroids in ([[-1], [1]], [[1], [-1]]):
        assert NeighbourLists(np.array(centroids)).nearest(
            np.array([[0]])
        ).entries.tolist() == [0]


def test_search_stops_early_for_points_near_centroids():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (256, 16))
    points = centroids.repeat(5, axis=0) + rng.integers(-9, 9, (1280, 16))
    result = NeighbourLists(centroids).nearest(points)
    assert (
        result.entries == np.arange(256).repeat(5)
    ).all() and result.n_visited.mean() < 64


def test_query_matches_reference_without_shuffling_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    with recorded_work(spark) as (_, plans):
        actual_df = queries.compressed_vectors(spark, data_dir)
        assert_same_rows(actual_df, reference_codes(read_rows(data_dir, "embeddings")))
    assert get_exchange_columns(plans) and not get_exchange_columns(plans) & {
        "embedding",
        "vector",
    }


def test_query_matches_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries_sql.COMPRESSED_VECTORS).to_arrow_table()
    assert_same_rows(
        queries.compressed_vectors(spark, sample_dir), expected.to_pylist()
    )


@pytest.mark.parametrize("n_rows", [3, 700])
def test_query_handles_edge_cases_and_duplicate_vectors(
    spark, tmp_path, no_broadcast, n_rows
):
    vectors = np.random.default_rng(1).integers(-3, 3, (n_rows, 8)) / 700
    vectors[::3] = vectors[0]
    invalid_vectors = [
        None,
        *([x, *[0.0] * 7] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [(n, vector, n % 3 or None) for n, vector in enumerate(vectors.tolist())]
    rows += [
        (-1 - n, vector, 1) for n, vector in enumerate([*invalid_vectors, [-0.0] * 8])
    ]
    pq.write_table(
        make_embedding_table([*rows[::-1], rows[1]]), tmp_path / "embeddings.parquet"
    )
    actual_df = queries.compressed_vectors(spark, str(tmp_path))
    assert_same_rows(actual_df, reference_codes(read_rows(tmp_path, "embeddings")))


def test_encoding_round_trips_uneven_subvectors_and_preserves_other_columns(spark):
    vectors = {None: [0.5, -1.0, 2.0, 0.25, 9.0], 7: [-3.0, 0.0, 1e-4, 1.5, -9.0]}
    embeddings_df = create_embeddings_df(spark, [*vectors.items(), (8, [1.0]), (9, [])])
    codebooks = learn_codebooks(embeddings_df, iterations=1)
    encoded_df = encode_vectors(embeddings_df, codebooks)
    assert encoded_df.select("row.*").columns == embeddings_df.drop("embedding").columns
    decoded = dict(encoded_df.select("row.vec_id", decode("code", codebooks)).collect())
    assert decoded == {
        key: pytest.approx(vec, abs=0.5 / 1024) for key, vec in vectors.items()
    }
    null_code_df = spark.createDataFrame([(None,)], "code binary")
    assert null_code_df.select(decode("code", codebooks)).first()[0] == []


def test_raises_when_quantization_error_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        learn_codebooks(create_embeddings_df(spark, [(1, [1.0, -1e30, 0.0, 0.0])]))


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_query_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    pq.write_table(make_embedding_table(rows), tmp_path / "embeddings.parquet")
    assert queries.compressed_vectors(spark, str(tmp_path)).collect() == []
