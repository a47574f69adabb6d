"""Listings whose wording is nearly the same, which the rule on identical titles misses.

Similarity is the Jaccard index of the sets of three consecutive lower-cased words (shingles). The
search is exact. Copies of a text are compared as one, and each text is keyed by its rarest
shingles, of which two similar texts must have one in common (Xiao and others 2008, 'Efficient
similarity joins for near duplicate detection'). Texts meet as a few numbers each; only the pairs
that those cannot rule out get their shingles attached, once, to be verified.

A few numbers say too little about a long text, so its shingles are dealt into parts by their hash,
and the parts meet instead. Two texts are never more similar than in their most similar part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.identity import fingerprint
from jobsieve.functions.text import has_min_words, squeeze
from jobsieve.operators.components import connected_components, with_component
from jobsieve.operators.joins import (
    lookup_join,
    build_bloom_filter,
    apply_bloom_filter,
    tiled_join,
)
from jobsieve.operators.ranking import count_by
from jobsieve.operators.reposts import describe_families
from jobsieve.sources.scratch import materialize

# Grouping takes a shortcut, which changes no group, through keys that more texts share.
HUB_SIZE = 256

# The shingles of a text are halved until its parts average at most this many.
PART_SHINGLES = 256

# Shingles are counted in this many buckets of hashes, however many different ones there are.
COUNT_BUCKETS = 1 << 21

_SHINGLE_WORDS = 3

# A task sorts about this many shingles at a time.
_SLICE_SHINGLES = 1 << 16

# A part's parity has a bit for each of 256 ranges of hashes, set if an odd number of its shingles
# fall there. Each bit in which two parts differ takes a shingle that only one of them has.
_PARITY = ("parity0", "parity1", "parity2", "parity3")

# Keeps a floating-point product from falling just short of a whole number.
_SLACK = 1e-9


def near_identical_pairs(
    postings: DataFrame, threshold: float = 0.8, min_words: int = 40
) -> DataFrame:
    """All pairs of postings with at least that `similarity`, `job_id_a` below `job_id_b`.

    The result grows with the square of a group of copies; where those are huge,
    `near_identical_groups` gives one row per posting instead.
    """
    listings = _prepare_listings(postings, min_words).filter(F.isnotnull("text"))
    texts = _distinct_texts(listings)
    keys = _keys(rare_shingles(texts, threshold), threshold)
    similar = _to_text_id_edges(
        _verified(_candidate_pairs(keys, keys, threshold), texts, threshold)
    )
    copied = texts.filter(F.col("copies") > 1).select("text_id", "text_id", F.lit(1.0))
    links = materialize(similar.union(copied))

    members = _prefilter_by_pairs(
        listings.select("text_id", "job_id", "company"), links, "text_id"
    )
    firsts = tiled_join(
        links, members.toDF("a", "job_a", "company_a"), "a", "b", "job_a"
    )
    pairs = tiled_join(
        firsts, members.toDF("b", "job_b", "company_b"), "b", "job_a", "job_b"
    )
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("job_a") < F.col("job_b"))
    ).select(
        F.least("job_a", "job_b").alias("job_id_a"),
        F.greatest("job_a", "job_b").alias("job_id_b"),
        "similarity",
        F.col("company_a").eqNullSafe(F.col("company_b")).alias("same_company"),
    )


def near_identical_groups(
    postings: DataFrame, threshold: float = 0.8, min_words: int = 40
) -> DataFrame:
    """Each posting with the family of all that chains of similar texts connect it to.

    A posting with fewer than `min_words` words is a family of one.
    """
    listings = _prepare_listings(postings, min_words)
    links = _to_text_id_edges(_spanning_edges(_distinct_texts(listings), threshold))
    components = connected_components(links)
    return describe_families(
        with_component(listings.drop("text"), components, "text_id")
    )


def rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """Each `part` of each text's `number`, with its `length`, parity and `keys`, rarest first.

    The keys are one more of its shingles than a similar part can lack, which is a share of 1 - t.
    Any order of the shingles finds all pairs if all texts use the same, so counts by bucket will
    do. Those fit in every task, and no shingle is shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    counts = texts.sparkSession.sparkContext.broadcast(_bucket_counts(texts))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch["shingles"].value_lengths().to_numpy())
            for start, size in zip(*_find_runs(ends // _SLICE_SHINGLES)):
                yield from _build_part_keys(
                    batch.slice(start, size), counts.value, threshold
                )

    numbers = ", ".join(f"{name} long" for name in ("number", "length", *_PARITY))
    parts = texts.select("number", "shingles").mapInArrow(
        keyed, f"{numbers}, keys array<long>"
    )
    return materialize(parts.withColumn("part", F.monotonically_increasing_id()))


def _prepare_listings(postings: DataFrame, min_words: int) -> DataFrame:
    """A description that is too short to compare has a null `text` and a `text_id` of its own."""
    is_long = has_min_words("description_raw", max(min_words, _SHINGLE_WORDS))
    text = F.when(is_long, squeeze("description_raw")).alias("text")
    # Squeezed texts hold no line feed.
    text_id = fingerprint(F.coalesce("text", F.concat(F.lit("\n"), "job_id")))
    listings = postings.select("job_id", "company", "date_scraped", text)
    return materialize(listings.withColumn("text_id", text_id))


def _distinct_texts(listings: DataFrame) -> DataFrame:
    """Each `text_id` with a `number` for short, its `copies` and its hashed `shingles`."""
    words = F.col("words")
    shingles = F.transform(
        F.sequence(F.lit(0), F.size(words) - _SHINGLE_WORDS),
        lambda at: F.xxhash64(*(words[at + step] for step in range(_SHINGLE_WORDS))),
    )
    return materialize(
        listings.filter(F.isnotnull("text"))
        .groupBy("text_id", "text")
        .agg(F.count("*").alias("copies"))
        .withColumn("words", F.split("text", " "))
        .select("text_id", "copies", F.array_distinct(shingles).alias("shingles"))
        .withColumn("number", F.monotonically_increasing_id())
    )


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    shingles = texts.select(F.explode("shingles").alias("hash"))
    buckets = shingles.select(F.pmod("hash", COUNT_BUCKETS).cast("int").alias("bucket"))
    found = (
        count_by(buckets, "bucket").withColumn("n", F.col("n").cast("float")).toArrow()
    )
    counts = np.zeros(COUNT_BUCKETS, np.float32)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def _build_part_keys(
    texts: pa.RecordBatch, counts: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """A text is halved as often as its length asks, and also as a shorter similar text would be."""
    shingles = texts["shingles"].flatten().to_numpy()
    sizes = texts["shingles"].value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    fewest = _split_depth(np.floor(sizes * threshold))
    most = _split_depth(sizes)
    for halvings in range(most.max() + 1):
        taken = ((fewest <= halvings) & (halvings <= most))[rows]
        if not taken.any():
            continue
        hashes = shingles[taken]
        parts = (rows[taken] << halvings) + (hashes >> 32) % (1 << halvings)
        order = np.lexsort((hashes, counts[hashes % len(counts)], parts))
        hashes, parts = hashes[order], parts[order]

        starts, lengths = _find_runs(parts)
        bits, words = 1 << (hashes & 63), (hashes >> 6) & 3
        parity = {
            name: np.bitwise_xor.reduceat(bits * (words == word), starts)
            for word, name in enumerate(_PARITY)
        }
        rarer = np.arange(len(hashes)) - np.repeat(starts, lengths)
        rarest = np.flatnonzero(
            rarer <= np.repeat(_max_missing_shingles(lengths, threshold), lengths)
        )
        bounds = np.append(np.searchsorted(rarest, starts), len(rarest)).astype(
            np.int32
        )
        # Only parts that were halved equally often share keys.
        keys = pa.ListArray.from_arrays(bounds, hashes[rarest] ^ halvings)
        numbers = texts["number"].take(parts[starts] >> halvings)
        yield pa.record_batch(
            {"number": numbers, "length": lengths, **parity, "keys": keys}
        )


def _find_runs(ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    return np.unique(ascending, return_index=True, return_counts=True)[1:]


def _split_depth(sizes: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(sizes / PART_SHINGLES, 1))).astype(np.int64)


def _max_missing_shingles(
    length: Column | np.ndarray, threshold: float
) -> Column | np.ndarray:
    return length * (1 - threshold) + _SLACK


def _keys(parts: DataFrame, threshold: float) -> DataFrame:
    """A row for each `key` of each part, and whether the part `leads` under it.

    A similar part that is no smaller lacks a share of (1 - t) / (1 + t) at most, so a part leads
    under fewer keys than it has.
    """
    keys = parts.select("*", F.posexplode("keys").alias("rarer", "key"))
    leads = F.col("rarer") * (1 + threshold) <= _max_missing_shingles(
        F.col("length"), threshold
    )
    return keys.withColumn("leads", leads).drop("keys", "rarer")


def _join_side(keys: DataFrame, name: str) -> DataFrame:
    carried = (
        each for each in ("length", *_PARITY, "component") if each in keys.columns
    )
    numbers = (F.col(each).alias(f"{each}_{name}") for each in carried)
    return keys.select("key", F.col("number").alias(name), *numbers)


def _may_be_similar(threshold: float) -> Column:
    """Whether lengths and parities allow parts of two texts, `a` and `b`, to be similar."""
    one, other = F.col("length_a"), F.col("length_b")
    differing = sum(
        F.bit_count(F.col(f"{x}_a").bitwiseXOR(F.col(f"{x}_b"))) for x in _PARITY
    )
    may_differ = (one + other) * ((1 - threshold) / (1 + threshold)) + _SLACK
    is_close = (differing <= may_differ) & (F.abs(one - other) <= may_differ)
    return is_close & (F.col("a") != F.col("b"))


def _candidate_pairs(
    leaders: DataFrame, others: DataFrame, threshold: float
) -> DataFrame:
    """Texts `a` and `b` that may be similar, once per key under which the smaller part leads.

    If the keys come with a `component`, two texts of the same one are no candidates.
    """
    small = F.col("length_a")
    large = F.col("length_b")
    wanted = (small < large) | ((small == large) & (F.col("a") < F.col("b")))
    if "component" in leaders.columns:
        wanted &= F.col("component_a") != F.col("component_b")
    pairs = tiled_join(
        _join_side(leaders.filter("leads"), "a"),
        _join_side(others, "b"),
        "key",
        "a",
        "b",
    )
    # Each of two texts can have the smaller of some two parts.
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return pairs.filter(_may_be_similar(threshold) & wanted).select(*ends)


def _verified(candidates: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The similar candidates, each once, with their `similarity` and both `text_id`s."""
    pairs = materialize(candidates.distinct())
    shingles = _prefilter_by_pairs(
        texts.select("number", "text_id", "shingles"), pairs, "number"
    )
    for name in "ab":
        pairs = lookup_join(
            pairs, shingles.toDF(name, f"text_id_{name}", f"shingles_{name}"), [name]
        )
    # As a generated column the intersection is worked out once, not again for every use of it.
    common = F.explode(F.array(F.size(F.array_intersect("shingles_a", "shingles_b"))))
    either = F.size("shingles_a") + F.size("shingles_b") - F.col("common")
    return (
        pairs.withColumn("common", common)
        .select(
            "a",
            "b",
            "text_id_a",
            "text_id_b",
            (F.col("common") / either).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _prefilter_by_pairs(rows: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """The rows whose column `name` is the `a` or `b` of a pair, and few others, not shuffled."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias(name))
    return materialize(apply_bloom_filter(rows, build_bloom_filter(ends), [name]))


def _to_text_id_edges(links: DataFrame) -> DataFrame:
    return links.select("text_id_a", "text_id_b", "similarity").toDF(
        "a", "b", "similarity"
    )


def _spanning_edges(texts: DataFrame, threshold: float) -> DataFrame:
    """Enough of the similar pairs to connect what all of them connect.

    The texts of a crowded key are first compared with one of them, the hub. Texts that this
    connects are not verified against each other, and the largest such crowd of a key is not even
    paired up, which spares a large group of near copies its square.
    """
    parts = rare_shingles(texts, threshold)
    keys = _keys(parts, threshold)
    spokes = _hub_candidate_pairs(parts, threshold)
    if count_by(spokes, "a").filter(F.col("n") >= HUB_SIZE).isEmpty():
        return _verified(_candidate_pairs(keys, keys, threshold), texts, threshold)

    links = materialize(_verified(spokes, texts, threshold))
    parts = materialize(with_component(parts, connected_components(links), "number"))
    followers = _keys(parts.filter(F.col("component") != F.col("number")), threshold)
    crowds = count_by(followers, "key", "component").filter(F.col("n") >= HUB_SIZE)
    main = materialize(
        crowds.groupBy("key").agg(F.max_by("component", "n").alias("main"))
    )
    keys = materialize(lookup_join(_keys(parts.drop("part"), threshold), main, ["key"]))
    is_settled = F.col("component").eqNullSafe(F.col("main"))
    settled = keys.filter(is_settled)
    loose = keys.filter(~is_settled)
    rest = _candidate_pairs(loose, keys, threshold).union(
        _candidate_pairs(settled, loose.filter(F.isnotnull("main")), threshold)
    )
    return links.union(_verified(rest, texts, threshold))


def _hub_candidate_pairs(parts: DataFrame, threshold: float) -> DataFrame:
    """The hub `a` of each crowded key with those texts `b` of the key that may be similar to it."""
    keys = _keys(parts, threshold)
    firsts = keys.groupBy("key").agg(
        F.count("*").alias("size"), F.min("part").alias("part")
    )
    hubs = materialize(
        _join_side(parts.join(firsts.filter(F.col("size") > HUB_SIZE), "part"), "a")
    )
    pairs = lookup_join(_join_side(keys, "b"), hubs, ["key"])
    return materialize(
        pairs.filter(_may_be_similar(threshold)).select("a", "b").distinct()
    )
