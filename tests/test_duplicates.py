"""Check connected components, repost families and near-duplicate detection against brute force."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from jobsieve.operators import joins, near_duplicates
from jobsieve.operators.components import connected_components
from jobsieve.operators.reposts import repost_families
from jobsieve.queries import audits
from jobsieve.session import setting
from tests.support import make_posting, read_rows, table, make_words


def groups_by_edges(nodes, edges) -> set[frozenset]:
    group_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = group_by_node[a] | group_by_node[b]
        group_by_node.update(dict.fromkeys(merged, merged))
    return set(group_by_node.values())


def groups_by_label(rows) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in rows:
        members[label].add(node)
    assert len(rows) == len({node for node, _ in rows})
    return set(map(frozenset, members.values()))


def build_shingle_sets(postings: list[dict]) -> dict[str, set]:
    tokens = {
        row["job_id"]: (row["description_raw"] or "").lower().split()
        for row in postings
    }
    return {
        key: set(zip(w, w[1:], w[2:]))
        for key, w in sorted(tokens.items())
        if len(w) >= 40
    }


def find_similar_pairs(postings: list[dict], threshold: float = 0.8) -> list[tuple]:
    shingles = build_shingle_sets(postings)
    companies = {row["job_id"]: row["company"] for row in postings}
    pairs = []
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            similarity := overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        ) >= threshold:
            pairs.append((a, b, similarity, companies[a] == companies[b]))
    return pairs


def assert_pairs(pairs_df, postings: list[dict], threshold: float = 0.8) -> None:
    assert sorted(map(tuple, pairs_df.collect())) == find_similar_pairs(
        postings, threshold
    )


def assert_groups(groups_df, postings: list[dict]) -> None:
    job_ids = [row["job_id"] for row in postings]
    edges = [pair[:2] for pair in find_similar_pairs(postings)]
    actual = groups_df.select("job_id", "family_id").collect()
    assert groups_by_label(actual) == groups_by_edges(job_ids, edges)


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_connected_components_above_in_memory_edge_limit(spark, threshold):
    rng = random.Random(5)
    chain = pairwise(range(400))
    star = ((1000, leaf) for leaf in range(1001, 1300))
    random_edges = (
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(300)
    )
    edges = [*chain, *star, *random_edges, (3000, 3000)]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", map(list, zip(*edges))))))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        actual = connected_components(edges_df, edges_in_memory=100).collect()
    assert groups_by_label(actual) == groups_by_edges(
        {node for edge in edges for node in edge}, edges
    )


def test_repost_families_link_transitively_by_title_and_description(spark):
    chain = [
        make_posting(
            n,
            company=f"Firm {n // 2}",
            title="T",
            description_raw=make_words(40, f"t{(n + 1) // 2}x"),
        )
        for n in range(200)
    ]
    unlinked = [
        make_posting(n, company="Unknown", title="T", description_raw=make_words(39))
        for n in (300, 301)
    ]
    families_df = (
        repost_families(table(spark, "jobs", chain + unlinked))
        .drop("job_id")
        .distinct()
    )
    assert sorted(map(tuple, families_df.collect())) == [
        ("job0000", 200, 100),
        ("job0300", 1, 1),
        ("job0301", 1, 1),
    ]


def test_near_identical_listings_match_brute_force(spark, data_dir):
    assert_pairs(
        audits.near_identical_listings(spark, data_dir), read_rows(data_dir, "jobs")
    )


@pytest.fixture
def small_crowds(monkeypatch):
    monkeypatch.setattr(near_duplicates, "HUB_SIZE", 8)
    monkeypatch.setattr(joins, "TILE_SIDE", 8)


def make_near_duplicate_postings() -> list[dict]:
    """Build duplicates, near-duplicates and template variants above and below the threshold."""
    text = make_words(80)
    texts = (
        [text] * 40 + [text.upper() + " x"] * 30 + [f"{text} {n}" for n in range(50)]
    )
    texts += [
        text.replace(f"word{n} ", "") + " " + make_words(n % 25, f"tail{n}x")
        for n in range(60)
    ]
    texts += [f"{text} {make_words(n, f'end{n % 3}x')}" for n in range(15, 60)]
    texts += ["a b c " * 20, "b c a " * 30]
    return [
        make_posting(n, description_raw=desc, company=None)
        for n, desc in enumerate(texts)
    ]


def test_finds_all_pairs_in_skewed_data(spark, no_broadcast, small_crowds):
    postings = make_near_duplicate_postings()
    assert_pairs(
        near_duplicates.near_identical_pairs(table(spark, "jobs", postings)), postings
    )


@pytest.mark.parametrize("threshold", [0.5, 1.0])
def test_custom_similarity_thresholds(spark, threshold):
    postings = make_near_duplicate_postings()
    pairs_df = near_duplicates.near_identical_pairs(
        table(spark, "jobs", postings), threshold
    )
    assert_pairs(pairs_df, postings, threshold)


def test_hub_comparison_optimization_preserves_groups(spark, small_crowds):
    postings = make_near_duplicate_postings()
    assert_groups(
        near_duplicates.near_identical_groups(table(spark, "jobs", postings)), postings
    )


def test_near_identical_groups_match_brute_force(spark, data_dir):
    assert_groups(
        audits.near_identical_groups(spark, data_dir), read_rows(data_dir, "jobs")
    )


def test_candidate_join_input_grows_at_most_linearly_with_text_length(
    spark, monkeypatch
):
    row_counts = []

    def count_join_inputs(left, right, *_):
        assert not any("array" in dtype for _, dtype in left.dtypes + right.dtypes)
        row_counts.append(left.count() + right.count())
        raise InterruptedError

    monkeypatch.setattr(near_duplicates, "tiled_join", count_join_inputs)
    for length in (200, 800):
        rng, template = random.Random(length), make_words(length).split()
        texts = [
            " ".join(word for word in template if rng.random() > 0.02)
            for _ in range(100)
        ]
        jobs_df = table(
            spark,
            "jobs",
            [make_posting(n, description_raw=x) for n, x in enumerate(texts)],
        )
        with pytest.raises(InterruptedError):
            near_duplicates.near_identical_pairs(jobs_df)
    assert 0 < row_counts[1] <= 4.5 * row_counts[0]


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record how many distinct candidate pairs are joined to their shingles per verification."""
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(candidates, *args):
        pair_counts.append(candidates.distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return pair_counts


def make_common_shingle_texts(n_texts: int, phrases: int, stock: int) -> list[str]:
    """Generate synthetic texts with no rare shingles. Only the first and last are similar."""
    rng = random.Random(n_texts)
    pool = [make_words(8, f"phrase{n}x") + " . ." for n in range(stock)]
    texts = [" ".join(rng.sample(pool, phrases)) for _ in range(n_texts)]
    return [*texts, texts[0] + " more"]


def make_postings(texts: list[str]) -> list[dict]:
    return [make_posting(n, description_raw=text) for n, text in enumerate(texts)]


def test_prunes_boilerplate_only_pairs_before_verification(
    spark, small_crowds, verified
):
    postings = make_postings(make_common_shingle_texts(200, phrases=8, stock=60))
    assert_groups(
        near_duplicates.near_identical_groups(table(spark, "jobs", postings)), postings
    )
    assert 0 < sum(verified) <= 5


def test_prunes_boilerplate_only_pairs_of_long_texts_before_verification(
    spark, verified
):
    postings = make_postings(make_common_shingle_texts(40, phrases=150, stock=400))
    assert_groups(
        near_duplicates.near_identical_groups(table(spark, "jobs", postings)), postings
    )
    assert 0 < sum(verified) <= 5


def test_large_near_duplicate_groups_avoid_quadratic_comparisons(
    spark, no_broadcast, small_crowds, verified
):
    postings = make_postings(
        [f"{make_words(80, f'kind{n % 2}x')} {n}" for n in range(200)]
    )
    assert_groups(
        near_duplicates.near_identical_groups(table(spark, "jobs", postings)), postings
    )
    assert sum(verified) <= 2 * len(postings)


@pytest.mark.parametrize(
    ("threshold", "buckets"), [(0.8, 1 << 21), (0.8, 3), (0.3, 64)]
)
def test_finds_all_long_text_pairs_regardless_of_partitioning_and_bucket_count(
    spark, monkeypatch, threshold, buckets
):
    monkeypatch.setattr(near_duplicates, "COUNT_BUCKETS", buckets)
    shingle_counts = (
        204,
        205,
        255,
        256,
        257,
        320,
        321,
        410,
        512,
        513,
        640,
        641,
        1024,
        1280,
        1281,
    )
    texts, rng = [make_words(n + 2) for n in shingle_counts], random.Random(buckets)
    texts += [" ".join(w for w in x.split() if rng.random() > 0.04) for x in texts * 3]
    postings = make_postings(texts)
    pairs_df = near_duplicates.near_identical_pairs(
        table(spark, "jobs", postings), threshold
    )
    assert_pairs(pairs_df, postings, threshold)


def test_unmatched_postings_are_excluded_from_pair_joins(spark, monkeypatch):
    row_counts = []

    def tiled_join_spy(left, right, on, *ids):
        if on != "key":
            row_counts.append(right.count())
        return joins.tiled_join(left, right, on, *ids)

    monkeypatch.setattr(near_duplicates, "tiled_join", tiled_join_spy)
    texts = make_common_shingle_texts(100, phrases=8, stock=60)
    postings = make_postings([*texts, texts[0], texts[1]])
    assert_pairs(
        near_duplicates.near_identical_pairs(table(spark, "jobs", postings)), postings
    )
    assert row_counts == [5, 5]
