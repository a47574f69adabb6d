"""Frequent itemsets and greedy learning paths, computed over the market's distinct skill sets."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.operators.cohort import skill_sets
from jobsieve.operators.joins import broadcast_if_small
from jobsieve.sources.scratch import materialize

_PATH_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "skill": pa.string(),
        "n_gained": pa.int64(),
        "n_covered": pa.int64(),
    }
)


def frequent_bundles(
    market: DataFrame, min_postings: int = 5, min_pct: float = 1
) -> DataFrame:
    """Return every set of two or more co-occurring skills that meets the minimum support.

    As in Apriori, each pass extends only the frequent bundles by one skill, so a posting with many
    skills never expands to all its subsets. Each pass is a count with partial aggregation before
    the shuffle. Unlike FP-growth, no task has to hold all the postings for a popular skill.
    """
    distinct_sets = materialize(skill_sets(market))
    n_postings = distinct_sets.agg(coalesce_zero(F.sum("n"))).first()[0]
    is_frequent = (F.col("n") >= min_postings) & (
        F.col("n") * 100 >= min_pct * n_postings
    )
    empty_bundle = F.array().cast("array<string>")
    candidates = _extend_bundles(
        distinct_sets.select(
            empty_bundle.alias("members"), F.col("skills").alias("later"), "n"
        )
    )
    levels = []
    while True:
        candidates = _extend_bundles(candidates)
        counts = candidates.groupBy("members").agg(F.sum("n").alias("n"))
        levels.append(materialize(counts.filter(is_frequent)))
        # A frequent bundle of size k requires k frequent subsets of size k - 1.
        if levels[-1].count() < len(levels) + 2:
            break
        candidates = candidates.join(
            broadcast_if_small(levels[-1]), "members", "left_semi"
        )
    return reduce(lambda left, right: left.union(right), levels).select(
        F.array_join("members", " + ").alias("bundle"),
        F.size("members").alias("n_skills"),
        "n",
        percent("n", F.lit(n_postings)).alias("pct"),
    )


def learning_path(market: DataFrame, max_steps: int = 10) -> DataFrame:
    """Order skills greedily, so that each one fully covers the most additional postings.

    Ties are broken by the number of postings that require the skill. Each step runs one
    aggregation and collects only the top row to the driver.
    """
    distinct_sets = materialize(skill_sets(market).filter(F.size("skills") > 0))
    path, learned, n_covered = [], [], 0
    for step in range(1, max_steps + 1):
        missing = F.array_except("skills", F.lit(learned).cast("array<string>"))
        marginal_gain = F.when(F.size("missing") == 1, F.col("n"))
        best = (
            distinct_sets.withColumn("missing", missing)
            .withColumn("skill", F.explode("missing"))
            .groupBy("skill")
            .agg(
                coalesce_zero(F.sum(marginal_gain)).alias("gain"),
                F.sum("n").alias("demand"),
            )
            .orderBy(F.desc("gain"), F.desc("demand"), "skill")
            .first()
        )
        if best is None:
            break
        learned.append(best.skill)
        n_covered += best.gain
        path.append(
            dict(zip(_PATH_SCHEMA.names, (step, best.skill, best.gain, n_covered)))
        )
    path_df = market.sparkSession.createDataFrame(
        pa.Table.from_pylist(path, _PATH_SCHEMA)
    )
    return path_df.withColumn(
        "pct_covered", percent("n_covered", distinct_sets.agg(F.sum("n")).scalar())
    )


def _extend_bundles(bundles: DataFrame) -> DataFrame:
    """Generate candidates by appending each remaining skill in `later` to a bundle's `members`."""
    return bundles.select("*", F.posexplode("later").alias("place", "skill")).select(
        F.concat("members", F.array("skill")).alias("members"),
        F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
        "n",
    )
