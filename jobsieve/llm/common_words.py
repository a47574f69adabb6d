"""Compute the exact top words per language without shuffling the full corpus vocabulary.

Words are first counted by hash bucket, which bounds the number of counts per task. A bucket's count
is an upper bound for its words, so only words in the largest buckets are then counted individually.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from jobsieve.llm.texts import split_words

# Hash buckets per language. Affects performance only, never the result.
BUCKETS = 4096

_BUCKETS_PER_WANTED_WORD = 4


def compute_top_word_frequencies(
    texts: DataFrame, languages: Sequence[str], n_words: int
) -> dict[str, dict[str, float]]:
    """Return the `n_words` most frequent words per language, with their relative frequencies.

    Counts every word in `text` for rows whose `lang` is in `languages`. Ties are broken by word in
    ascending order. A language with no words maps to an empty dict.
    """
    occurrences = _explode_words(texts, languages)
    n_candidates = _BUCKETS_PER_WANTED_WORD * n_words
    total = F.sum("n").over(Window.partitionBy(_language_index()))
    bucket_counts = _count_by(occurrences, "bucket").withColumn("total", total)
    top_buckets = _collect_top_per_language(
        bucket_counts, n_candidates + 1, ties_by="bucket"
    )

    candidate_buckets = [
        str(row["bucket"])
        for rows in top_buckets.values()
        for row in rows[:n_candidates]
    ]
    # Upper bound on the count of any word outside the candidate buckets.
    upper_bounds = [
        max(
            (row["n"] for row in top_buckets.get(lang_index, [])[n_candidates:]),
            default=0,
        )
        for lang_index in range(len(languages))
    ]

    def collect_top_words(condition: Column, threshold: Column) -> dict[int, list[Row]]:
        counts = _count_by(occurrences.filter(condition), "bucket", "word")
        return _collect_top_per_language(
            counts.filter(F.col("n") > threshold), n_words, ties_by="word"
        )

    top_words = {}
    if candidate_buckets:
        upper_bound = F.get(F.lit(upper_bounds), _language_index().cast("int"))
        top_words = collect_top_words(
            F.expr(f"bucket IN ({', '.join(candidate_buckets)})"), upper_bound
        )
    # Fall back to a full word count for languages with too few words above the upper bound.
    fallback_langs = [
        i
        for i in top_buckets
        if upper_bounds[i] and len(top_words.get(i, [])) < n_words
    ]
    if fallback_langs:
        top_words |= collect_top_words(_language_index().isin(fallback_langs), F.lit(0))
    return {
        lang: {
            row["word"]: row["n"] / top_buckets[i][0]["total"]
            for row in top_words.get(i, [])
        }
        for i, lang in enumerate(languages)
    }


def _explode_words(texts: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Explode texts into `word` and `bucket` rows. Each language has a contiguous bucket range."""
    lang_index = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    bucket = F.col("number") * BUCKETS + F.pmod(F.hash("word"), BUCKETS)
    return (
        texts.select(lang_index.cast("int").alias("number"), "text")
        .filter(F.col("number") >= 0)
        .select("number", F.explode(split_words(F.col("text"))).alias("word"))
        .select(bucket.alias("bucket"), "word")
    )


def _language_index() -> Column:
    return F.floor(F.col("bucket") / BUCKETS)


def _count_by(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy(*keys).agg(F.count("*").alias("n"))


def _collect_top_per_language(
    counts: DataFrame, limit: int, ties_by: str
) -> dict[int, list[Row]]:
    """Collect each language's top `limit` rows by descending `n`, keyed by language index."""
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("n"), ties_by)
    )
    ranked = counts.withColumn("number", _language_index()).withColumn("rank", rank)
    top_rows = defaultdict(list)
    for row in sorted(
        ranked.filter(F.col("rank") <= limit).collect(), key=lambda row: row["rank"]
    ):
        top_rows[row["number"]].append(row)
    return dict(top_rows)
