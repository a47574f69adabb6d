import math
import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsieve.llm import minhash, queries, queries_sql
from jobsieve.llm.minhash import drop_near_duplicates, near_duplicate_groups
from jobsieve.llm.sequential_verifier import (
    BAND_HASHES,
    BATCH_HASHES,
    SequentialVerifier,
    compute_posteriors,
)
from jobsieve.llm.shingle_sets import ShingleSets
from jobsieve.sources.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    numbered,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, read_rows, collect_rows, make_words


def reference_shingles(text: str | None, size: int = 5) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + size]) for start in starts}


def reference_groups(rows: list[dict], min_percent: int) -> list[dict]:
    shingle_sets = [reference_shingles(row["text"]) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right) if 2 * len(left) > len(right) > len(left) / 2 else 0
        if overlap and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    results = []
    for row, shingles, group in zip(rows, shingle_sets, groups):
        doc_id = row["doc_id"]
        component_id = min(
            {rows[member]["doc_id"] for member in group} - {None}, default=None
        )
        assignment = {"component_id": component_id, "kept": component_id == doc_id}
        results.append({"doc_id": doc_id, "n_shingles": len(shingles), **assignment})
    return results


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}"
    return " ".join(tokens)


def make_overlapping_pairs(n_shared: int, n_pairs: int) -> ShingleSets:
    """Build pairs in which texts 2i and 2i + 1 share `n_shared` of their 200 distinct unigrams."""
    n_unique = (200 - n_shared) // 2
    texts = [
        f"{make_words(n_shared, f'p{pair}x')} {make_words(n_unique, f'{side}{pair}x')}"
        for pair in range(n_pairs)
        for side in "lr"
    ]
    return ShingleSets(pa.array(texts), 1)


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\v\xa0\x1c\0", max_size=40), min_size=1),
    st.integers(1, 40),
)
def test_sizes_and_overlaps_match_reference_sets(texts, size):
    shingle_sets = ShingleSets(pa.array(texts), size)
    reference_sets = [reference_shingles(text, size) for text in texts]
    assert shingle_sets.sizes.tolist() == list(map(len, reference_sets))
    non_empty = np.flatnonzero(shingle_sets.sizes)
    assert shingle_sets.overlaps(0, non_empty).tolist() == [
        len(reference_sets[0] & shingles) for shingles in reference_sets if shingles
    ]
    last_text_set = ShingleSets(pa.array(texts[-1:]), size)
    assert (last_text_set.signatures(8)[0] == shingle_sets.signatures(8)[-1]).all()


def test_signature_matches_behave_as_independent_trials():
    signatures = make_overlapping_pairs(170, 1000).signatures(416)
    matches = signatures[::2] == signatures[1::2]
    match_prob = 0.85 + 0.15 / 256
    assert matches.mean() == pytest.approx(match_prob, abs=0.003)
    assert matches.sum(axis=1).var() == pytest.approx(
        416 * match_prob * (1 - match_prob), rel=0.15
    )
    assert matches.reshape(-1, 8).all(axis=1).mean() == pytest.approx(
        match_prob**8, abs=0.01
    )


def test_posterior_matches_beta_distribution_tail():
    rates = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 27, 32):
        density = rates**matches * (1 - rates) ** (32 - matches)
        tail = density[rates > 0.85].sum() / density.sum()
        assert compute_posteriors(32, 0.85)[matches] == pytest.approx(
            tail, rel=1e-4, abs=0
        )


@pytest.mark.parametrize(
    "percent, allowed", [(70, 1e-2), (85, 1e-7), (95, 1e-12), (100, 1e-7)]
)
def test_false_negative_rate_at_threshold_is_within_bound(percent, allowed):
    verifier = SequentialVerifier(5, percent, allowed)
    match_prob = percent / 100 + (1 - percent / 100) / 256
    false_negative_rate = (1 - match_prob**BAND_HASHES) ** (
        verifier.n_hashes // BAND_HASHES
    )
    for n_batches, min_matches in enumerate(verifier.min_matches, 1):
        n = n_batches * BATCH_HASHES
        false_negative_rate += sum(
            math.comb(n, m) * match_prob**m * (1 - match_prob) ** (n - m)
            for m in range(min_matches)
        )
    assert false_negative_rate <= allowed


@pytest.mark.parametrize("n_shared, n_surviving", [(170, 300), (120, 0)])
def test_signature_filter_prunes_only_dissimilar_pairs(n_shared, n_surviving):
    verifier = SequentialVerifier(1, 85, 1e-7)
    shingle_sets = make_overlapping_pairs(n_shared, 300)
    left = np.arange(0, 600, 2)
    candidates, _ = verifier.survivors(
        shingle_sets.signatures(verifier.n_hashes), shingle_sets.sizes, left, left + 1
    )
    assert len(candidates) == n_surviving


@pytest.mark.parametrize("n_words, n_links", [(850, 1), (849, 0)])
def test_uses_exact_jaccard_similarity_at_threshold(n_words, n_links):
    texts = pa.array(
        [make_words(925), f"{make_words(n_words)} {make_words(75, 'other')}"]
    )
    assert (
        len(SequentialVerifier(1, 85, 1e-7).spanning_links(texts, np.arange(2)))
        == n_links
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents() + numbered(["One\ttwo ", "É x", "é x"])
    corpus_df = create_documents_df(spark, rows)
    groups_df = materialize(near_duplicate_groups(corpus_df))
    expected = reference_groups(rows, 80)
    assert_same_rows(groups_df, expected)
    retained_ids = {row["doc_id"] for row in expected if row["kept"]}
    retained_rows = [
        row for row in collect_rows(corpus_df) if row["doc_id"] in retained_ids
    ]
    assert_same_rows(drop_near_duplicates(corpus_df, groups_df), retained_rows)


def test_groups_transitive_and_near_threshold_duplicates_across_blocks(
    spark, no_broadcast
):
    template = generate_prose(200, 1)
    passage = generate_prose(80, 2)
    long_text = generate_prose(900, 3).split()
    texts = [
        apply_random_edits(template, 1 + seed % 5, seed) for seed in range(150)
    ] + [template] * 50
    texts += [
        f"{passage} {generate_prose(5 + seed % 20, 100 + seed)}" for seed in range(80)
    ]
    texts += [" ".join(long_text[start : start + 200]) for start in range(0, 700, 14)]
    random.Random(0).shuffle(texts)
    options = {"min_percent": 85, "block_shingles": 4000, "tile_side": 7}
    groups_df = near_duplicate_groups(
        create_documents_df(spark, numbered(texts)), **options
    )
    assert_same_rows(groups_df, reference_groups(numbered(texts), 85))


def test_groups_large_near_duplicate_cluster_without_cross_block_comparisons(
    spark, monkeypatch
):
    def record_comparisons(*args):
        comparisons.append(find_comparisons(*args))
        return comparisons[-1]

    find_comparisons = minhash._meetings_across_blocks
    comparisons = []
    template = generate_prose(200, 1)
    monkeypatch.setattr(minhash, "_meetings_across_blocks", record_comparisons)
    near_duplicates_df = create_documents_df(
        spark, numbered([apply_random_edits(template, 1, seed) for seed in range(3000)])
    )
    groups_df = near_duplicate_groups(near_duplicates_df, block_shingles=50_000)
    assert {row.component_id for row in groups_df.collect()} == {0} and comparisons[
        0
    ].isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_and_sql(spark, sample_dir):
    actual = collect_rows(queries.minhash_groups(spark, sample_dir))
    assert_same_rows(actual, reference_groups(read_rows(sample_dir, "documents"), 85))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.MINHASH_GROUPS).to_arrow_table()
    assert_same_rows(actual, expected.to_pylist())
