import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from jobsieve.llm import queries, simhash
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    get_exchange_columns,
    read_rows,
    recorded_work,
    collect_rows,
    make_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, frozenset]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    )
    return find_components(fingerprints, edges)


def reference_result(rows: list[dict]) -> list[dict]:
    fingerprints = [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    components = reference_groups({value for _, value in fingerprints})
    component_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        component_ids.setdefault(components[value], doc_id)
    return [
        dict(
            doc_id=doc_id,
            fingerprint=f"{value:016x}",
            component_id=component_ids.get(components[value]),
        )
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(
    "max_distance, block_rows", [(3, 256), (3, 8), (1, 256), (6, 16)]
)
def test_spanning_links_match_brute_force_components(
    spark, monkeypatch, max_distance, block_rows
):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(900):
        changed_bytes = rng.sample(
            range(8), rng.randint(max_distance, max_distance + 1)
        )
        flip_mask = sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes)
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    dense_cluster = {
        fingerprints[0] ^ rng.getrandbits(24) & rng.getrandbits(24) for _ in range(300)
    }
    fingerprints = set(fingerprints) | dense_cluster

    table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    edges = simhash.spanning_links(spark.createDataFrame(table), max_distance).collect()
    actual = find_components(fingerprints, ((a % 2**64, b % 2**64) for a, b in edges))
    assert actual == reference_groups(fingerprints, max_distance)


def test_edge_case_documents_match_reference_without_broadcast(spark, no_broadcast):
    rows = make_edge_case_documents()
    actual = collect_rows(
        simhash.near_duplicate_groups(create_documents_df(spark, rows))
    )
    actual_hex = [
        row | {"fingerprint": f"{row['fingerprint'] % 2**64:016x}"} for row in actual
    ]
    assert_same_rows(actual_hex, reference_result(rows))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = make_edge_case_documents()
    representatives = {
        result["fingerprint"]: row
        for row, result in zip(rows, reference_result(rows))
        if result["component_id"] == row["doc_id"]
    }
    deduplicated_df = simhash.drop_near_duplicates(create_documents_df(spark, rows))
    assert_same_rows(
        deduplicated_df, create_documents_df(spark, list(representatives.values()))
    )


def test_deduplicates_heavily_repeated_rows_without_broadcast(spark, no_broadcast):
    distinct_rows = [
        (doc_id, make_words(30, f"text{doc_id}x")) for doc_id in (None, *range(20))
    ]
    rows = [
        *distinct_rows,
        *[distinct_rows[0], distinct_rows[3], (99, distinct_rows[5][1])] * 15,
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        distinct_rows, key=repr
    )


def test_text_is_not_shuffled_when_duplicates_are_few(spark, sample_dir):
    with recorded_work(spark) as (_, plans):
        deduplicated_df = simhash.drop_near_duplicates(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        )
        deduplicated_df.write.format("noop").mode("append").save()
    exchange_columns = get_exchange_columns(plans)
    assert "fingerprint" in exchange_columns and not exchange_columns & {"text", "row"}


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference(spark, sample_dir):
    expected = reference_result(read_rows(sample_dir, "documents"))
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
