"""Approximate aggregations that use mergeable sketches to avoid shuffling companies and titles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import normalize_text
from jobsieve.operators.dashboard import ALL
from jobsieve.operators.tagging import explode_skills

# The error of a frequent-items sketch with m counters is at most this factor * row count / m.
_SKETCH_ERROR = 3.5

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 64


def employers_per_skill(market: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct companies requiring each skill, per role and for `ALL` roles.

    The default HyperLogLog precision has a standard error of 0.8 percent.
    """
    company_hash = F.when(F.isnotnull("company"), F.xxhash64("company")).alias(
        "company"
    )
    role_sketches = (
        explode_skills(market, "role", company_hash)
        .groupBy("role", "skill")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("company", precision_bits).alias("sketch"),
        )
    )
    return (
        role_sketches.withColumn("role", F.explode(F.array("role", F.lit(ALL))))
        .groupBy("role", "skill")
        .agg(
            F.sum("n").alias("n_postings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_companies"),
        )
    )


def frequent_titles(postings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all titles with at least `min_share` of the postings, and none below half that share.

    The error in `approx_n` is at most `min_share / 4` times the total posting count `n_total`.
    """
    tolerance = min_share / 4
    n_counters = math.ceil(_SKETCH_ERROR / tolerance)
    titles = postings.select(
        normalize_text("title").alias("title"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    sketches = titles.groupBy("group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("title"), F.lit(n_counters)
        ).alias("sketch"),
        F.count("*").alias("n"),
    )
    # Merging zero sketches raises an error; grouping by a constant returns no rows instead.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(n_counters)
        ).alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(n_counters)
    )
    return merged.select(
        F.inline(estimates).alias("title_key", "approx_n"), "n_total"
    ).filter(F.col("approx_n") >= (min_share - tolerance) * F.col("n_total"))
