"""Detect boilerplate text on each site's pages and measure how much leaks into descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.binding import let
from jobsieve.functions.identity import fingerprint, url_host
from jobsieve.functions.markup import visible_text_nodes
from jobsieve.functions.text import coalesce_empty, squeeze
from jobsieve.operators.full_text import is_http_ok, classify_texts
from jobsieve.operators.joins import lookup_join, build_bloom_filter, apply_bloom_filter
from jobsieve.rules import PageRules
from jobsieve.sources.scratch import materialize

MIN_POSTINGS = 5
MIN_PERCENT = 20


def repeated_phrases(
    page_fetches: DataFrame,
    min_postings: int = MIN_POSTINGS,
    min_percent: float = MIN_PERCENT,
    rules: PageRules = PageRules(),
) -> DataFrame:
    """Return each `phrase` that meets both `min_postings` and `min_percent` for its `host`.

    A phrase is a whole visible text node, lowercased and with whitespace collapsed. `n_host` counts
    the host's postings with a page, `n_postings` those with the phrase, and `n_leaked` those with a
    page whose accepted text still contains it. Retries and duplicate rows are counted once.

    Pages are parsed once, before any shuffle. Phrases are counted by fingerprint, so phrase text
    is shuffled only for the final result.
    """
    pages = materialize(_phrases_by_page(page_fetches, rules))
    occurrences = pages.select("host", "job_id", F.inline("phrases"))
    occurrences = occurrences.withColumn("key", fingerprint("phrase"))
    frequent = materialize(
        occurrences.groupBy("host", "key", "job_id")
        .agg(F.max("is_leaked").alias("is_leaked"))
        .groupBy("host", "key")
        .agg(
            F.count("*").alias("n_postings"), F.count_if("is_leaked").alias("n_leaked")
        )
        .filter(F.col("n_postings") >= min_postings)
    )
    host_counts = materialize(
        pages.groupBy("host").agg(F.count_distinct("job_id").alias("n_host"))
    )
    meets_min_percent = 100 * F.col("n_postings") >= min_percent * F.col("n_host")
    boilerplate = materialize(
        lookup_join(frequent, host_counts, ["host"]).filter(meets_min_percent)
    )
    join_keys = ["host", "key"]
    phrases = (
        apply_bloom_filter(
            occurrences, build_bloom_filter(boilerplate.select(join_keys)), join_keys
        )
        .select(*join_keys, "phrase")
        .distinct()
    )
    return boilerplate.join(phrases, join_keys).select(
        "host", "phrase", "n_host", "n_postings", "n_leaked"
    )


def _phrases_by_page(page_fetches: DataFrame, rules: PageRules) -> DataFrame:
    def flag_leaked_phrases(accepted_text: Column) -> Column:
        return F.transform(
            F.array_distinct(F.transform("nodes", lambda node: squeeze(node))),
            lambda phrase: F.struct(
                phrase.alias("phrase"),
                accepted_text.contains(phrase).alias("is_leaked"),
            ),
        )

    parsed = page_fetches.filter(is_http_ok()).withColumn(
        "nodes", visible_text_nodes("html")
    )
    classified = classify_texts(
        parsed.withColumn("text", F.concat_ws(" ", "nodes")), rules
    )
    phrases = let(squeeze(coalesce_empty("text")), flag_leaked_phrases).alias("phrases")
    return classified.select(
        url_host(coalesce_empty("url")).alias("host"), "job_id", phrases
    )
