"""Builds the posting populations that the reports aggregate over.

The *cohort* is the clean postings with an analyst role. A *market* is the cohort with each
posting's `skills` as a sorted array, which is empty for an untagged posting. Percentages are
computed over all postings in a group, but mean skill counts over tagged postings only, since
missing tags usually indicate missing text rather than a job with no requirements.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.wording import is_entry_level
from jobsieve.operators.ranking import count_by
from jobsieve.rules import CLEAN, NOT_ANALYST, ReportRules


def is_clean(flag_col: str = "data_quality_flag") -> Column:
    return F.col(flag_col) == CLEAN


def in_cohort(
    flag_col: str = "data_quality_flag", role_col: str = "title_normalized"
) -> Column:
    """Return the cohort predicate. Filtering on it drops postings with a null flag or role."""
    return is_clean(flag_col) & (F.col(role_col) != NOT_ANALYST)


def select_cohort(postings: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """Filter postings to the cohort and add `role` and `is_entry`."""
    is_entry = is_entry_level("title", rules.entry_level_words)
    return postings.filter(in_cohort()).withColumns(
        {"role": F.col("title_normalized"), "is_entry": is_entry}
    )


def with_skills(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Add each posting's distinct `skills`, sorted by code point, and `n_skills`.

    Tags are aggregated before the join, so duplicates are removed map-side and both sides have
    one row per join key. Spark eliminates the join if a report uses neither column.
    """
    job_skills = tags.groupBy("job_id").agg(
        F.sort_array(F.collect_set("skill")).alias("skills")
    )
    return (
        postings.join(job_skills, "job_id", "left")
        .withColumn("skills", F.coalesce("skills", F.array()))
        .withColumn("n_skills", F.size("skills").cast("long"))
    )


def build_market(
    postings: DataFrame, tags: DataFrame, rules: ReportRules = ReportRules()
) -> DataFrame:
    """Join the cohort with its stored skills to build the input for most reports."""
    return with_skills(select_cohort(postings, rules), tags)


def is_tagged() -> Column:
    return F.col("n_skills") > 0


def mean_skills(condition: Column | bool = True) -> Column:
    """Return the mean skill count of tagged postings matching `condition`, or null if none do."""
    return F.avg(F.when(is_tagged() & condition, F.col("n_skills")))


def skill_counts(market: DataFrame, *group_cols: str) -> DataFrame:
    """Count postings per group and `skill` as `n`, with the group total as `n_group`.

    Untagged postings are counted under a null skill. Both counts are computed in one pass: each
    posting is also counted under its first skill, and those counts sum to the group total.
    """
    exploded = market.select(
        *group_cols, F.posexplode_outer("skills").alias("place", "skill")
    )
    counts = exploded.groupBy(*group_cols, "skill").agg(
        F.count("*").alias("n"), F.count_if(F.zeroifnull("place") == 0).alias("n_group")
    )
    return counts.withColumn(
        "n_group", F.sum("n_group").over(Window.partitionBy(*group_cols))
    )


def skill_sets(market: DataFrame) -> DataFrame:
    """Count postings per distinct `skills` array as `n`, which suffices to count combinations."""
    return count_by(market, "skills")
