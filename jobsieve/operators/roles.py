"""Aggregate market demand by role and compare the roles' skill profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.operators.cohort import skill_counts
from jobsieve.operators.ranking import breakdown, with_rank
from jobsieve.rules import DOMAINS, MIN_ROLE_POSTINGS
from jobsieve.sources.scratch import materialize


def role_demand(cohort: DataFrame) -> DataFrame:
    """Return each role's posting count and share of the cohort, largest first."""
    return breakdown(cohort, "role")


def skill_rate_by_role(market: DataFrame, skill: str = DOMAINS[0]) -> DataFrame:
    """Return the share of each role's postings that require `skill`, largest role first."""
    role_counts = market.groupBy("role").agg(
        F.count("*").alias("n"),
        F.count_if(F.array_contains("skills", skill)).alias("n_with"),
    )
    return with_rank(
        role_counts.withColumn("pct", percent("n_with", "n")), F.desc("n"), "role"
    )


def role_skill_matrix(market: DataFrame) -> DataFrame:
    """Return each observed (role, skill) pair with the skill's share of the role's postings."""
    counts = skill_counts(market, "role").filter(F.isnotnull("skill"))
    return counts.withColumnRenamed("n_group", "n_role").withColumn(
        "pct", percent("n", "n_role")
    )


def top_skills_by_role(
    market: DataFrame, k: int = 5, min_postings: int = MIN_ROLE_POSTINGS
) -> DataFrame:
    """Return the `k` most frequent skills for each role with at least `min_postings` postings."""
    rank = F.row_number().over(Window.partitionBy("role").orderBy(F.desc("n"), "skill"))
    role_skills = role_skill_matrix(market).filter(F.col("n_role") >= min_postings)
    role_skills = role_skills.select(
        "role", rank.cast("long").alias("rank"), "skill", "n", "pct"
    )
    return role_skills.filter(F.col("rank") <= k)


def role_profile(market: DataFrame, min_postings: int = MIN_ROLE_POSTINGS) -> DataFrame:
    """Return the posting count, mean skill count and top skill of roles meeting `min_postings`."""
    has_skill = F.isnotnull("skill")
    n_tags = F.sum(F.when(has_skill, F.col("n")))
    n_tagged = F.max("n_group") - coalesce_zero(F.sum(F.when(~has_skill, F.col("n"))))
    sort_key = F.when(has_skill, F.struct(-F.col("n"), "skill"))
    return (
        skill_counts(market, "role")
        .filter(F.col("n_group") >= min_postings)
        .groupBy("role")
        .agg(
            F.max("n_group").alias("n"),
            coalesce_zero(F.try_divide(n_tags, n_tagged)).alias("avg_skills"),
            F.min(sort_key)["skill"].alias("leading_skill"),
        )
    )


def role_similarity(
    market: DataFrame, min_postings: int = MIN_ROLE_POSTINGS
) -> DataFrame:
    """Return the `cosine` similarity of skill rates and the `widest_gap_skill` per role pair.

    Only roles with at least `min_postings` postings are compared. The self-join runs on the
    role-skill matrix, whose size depends on the rules and the skill dictionary, not on the number
    of postings. Gaps are compared as integers, so ties are exact.
    """
    matrix = materialize(
        role_skill_matrix(market).filter(F.col("n_role") >= min_postings)
    )
    counts = F.map_from_entries(F.collect_list(F.struct("skill", "n")))
    dense_matrix = (
        matrix.groupBy("role", "n_role")
        .agg(counts.alias("counts"))
        .withColumn("skills", matrix.agg(F.collect_set("skill")).scalar())
        .withColumn("skill", F.explode_outer("skills"))
        .select(
            "skill",
            "role",
            coalesce_zero(F.try_element_at("counts", "skill")),
            "n_role",
        )
    )
    pairs = (
        dense_matrix.toDF("skill", "role_a", "a", "all_a")
        .join(dense_matrix.toDF("skill", "role_b", "b", "all_b"), "skill")
        .filter((F.col("role_a") < F.col("role_b")) & (F.col("a") + F.col("b") > 0))
    )
    a = F.col("a").cast("decimal(18, 0)")
    b = F.col("b").cast("decimal(18, 0)")
    gap = F.abs(a * F.col("all_b") - b * F.col("all_a"))
    cosine = F.sum(a * b).cast("double") / (F.sqrt(F.sum(a * a)) * F.sqrt(F.sum(b * b)))
    return pairs.groupBy("role_a", "role_b").agg(
        F.least(cosine, F.lit(1.0)).alias("cosine"),
        F.min(F.struct(-gap, "skill"))["skill"].alias("widest_gap_skill"),
    )
