"""Compares the requirements of postings with an entry-level title to the rest of the market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.operators.cohort import is_tagged, mean_skills, skill_counts
from jobsieve.operators.ranking import top_k
from jobsieve.rules import HIGH_SKILL_COUNT_THRESHOLD


def skill_bar(
    market: DataFrame, high_bar: int = HIGH_SKILL_COUNT_THRESHOLD
) -> DataFrame:
    """Summarize entry-level skill requirements in a single row.

    Reports the entry-level share, the mean skill count of entry-level and other postings, and the
    share of tagged entry-level postings with at least `high_bar` skills. The comparison columns
    are null if no entry-level posting is tagged.
    """
    is_entry = F.col("is_entry")
    metrics = market.agg(
        F.count("*").alias("n_cohort"),
        F.count_if(is_entry).alias("n_entry"),
        F.count_if(is_entry & is_tagged()).alias("n_tagged"),
        mean_skills(is_entry).alias("avg_entry"),
        coalesce_zero(mean_skills(~is_entry)).alias("avg_rest"),
        F.count_if(is_entry & (F.col("n_skills") >= high_bar)).alias("n_high_bar"),
    )
    is_comparable = F.col("n_tagged") > 0
    return metrics.select(
        "n_cohort",
        "n_entry",
        percent("n_entry", "n_cohort").alias("pct_entry"),
        "avg_entry",
        F.when(is_comparable, F.col("avg_rest")).alias("avg_rest"),
        F.when(is_comparable, F.col("n_high_bar")).alias("n_high_bar"),
        percent("n_high_bar", "n_tagged").alias("pct_high_bar"),
    )


def most_demanding(market: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` entry-level postings by skill count."""
    entry_postings = market.filter(F.col("is_entry") & is_tagged())
    postings = entry_postings.select("job_id", "title", "company", "n_skills")
    return top_k(postings, k, F.desc("n_skills"), "job_id")


def skill_gap(market: DataFrame) -> DataFrame:
    """Compute each skill's share of entry-level and other postings per role, and their `ratio`."""

    def get_level_count(is_entry: bool, count_col: str) -> Column:
        return coalesce_zero(
            F.max(F.when(F.col("is_entry") == is_entry, F.col(count_col)))
        )

    pivoted = (
        skill_counts(market, "role", "is_entry")
        .groupBy("role", "skill")
        .agg(
            get_level_count(True, "n").alias("n_entry"),
            get_level_count(False, "n").alias("n_rest"),
            get_level_count(True, "n_group").alias("all_entry"),
            get_level_count(False, "n_group").alias("all_rest"),
        )
    )
    role_window = Window.partitionBy("role")
    shares = {
        "pct_entry": percent("n_entry", F.max("all_entry").over(role_window)),
        "pct_rest": percent("n_rest", F.max("all_rest").over(role_window)),
    }
    return (
        pivoted.withColumns(shares)
        .filter(F.isnotnull("skill"))
        .withColumn("ratio", F.try_divide("pct_entry", "pct_rest"))
        .drop("all_entry", "all_rest")
    )


def label_mismatch(
    market: DataFrame, max_years: int = 2, high_bar: int = HIGH_SKILL_COUNT_THRESHOLD
) -> DataFrame:
    """Count each company's entry-level postings with high experience or skill requirements."""
    high_experience = F.col("experience_min") > max_years
    high_skills = F.col("n_skills") >= high_bar
    company_counts = (
        market.filter("is_entry")
        .groupBy("company")
        .agg(
            F.count("*").alias("n_entry"),
            F.count_if(high_experience).alias("n_experienced"),
            F.count_if(high_skills).alias("n_high_bar"),
            F.count_if(high_experience | high_skills).alias("n_mismatch"),
        )
    )
    return company_counts.withColumn("pct_mismatch", percent("n_mismatch", "n_entry"))
