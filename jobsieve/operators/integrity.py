"""Integrity checks for constraints that a database would enforce but plain files do not."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.dates import iso_date
from jobsieve.functions.identity import posting_key
from jobsieve.functions.measures import coalesce_zero
from jobsieve.functions.skills import SkillDictionary
from jobsieve.functions.text import coalesce_empty
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ranking import row_count
from jobsieve.rules import FLAGS
from jobsieve.sources.scratch import materialize

TAG_CHECKS = ("orphan_tag", "repeated_tag", "unknown_skill")
POSTING_CHECKS = (
    "bad_date",
    "posted_after_scraped",
    "reversed_experience",
    "reversed_salary",
    "bad_flag",
    "key_mismatch",
)

_MAX_EXAMPLES = 5


class IntegrityError(ValueError):
    """Raised when postings violate the store's integrity constraints."""


def require_valid_postings(
    postings: DataFrame, keeping: DataFrame | None = None
) -> None:
    """Raise on a null title, a null or duplicate key, or a missing key from `keeping`."""
    entries = postings.select(
        "job_id", F.lit(1).alias("n"), F.isnull("title").alias("untitled")
    )
    if keeping is not None:
        entries = entries.union(keeping.select("job_id", F.lit(0), F.lit(False)))
    violation = (
        F.when(F.isnull("job_id"), "has no job_id")
        .when(F.sum("n") > 1, "is repeated")
        .when(F.sum("n") == 0, "is lost")
        .when(F.max("untitled"), "has no title")
    )
    violations = (
        entries.groupBy("job_id")
        .agg(violation.alias("problem"))
        .dropna(subset="problem")
    )
    if examples := violations.take(_MAX_EXAMPLES):
        raise IntegrityError(
            "; ".join(f"posting {job_id} {reason}" for job_id, reason in examples)
        )


def offending_postings(postings: DataFrame) -> DataFrame:
    """Return one row per posting and failed check in `POSTING_CHECKS`, with its `check_name`."""
    posted_date = iso_date(F.col("date_posted"))
    expected_key = posting_key(
        coalesce_empty("title"), coalesce_empty("company"), coalesce_empty("url")
    )
    failure_conditions = {
        "bad_date": posted_date.isNull(),
        "posted_after_scraped": posted_date > F.col("date_scraped"),
        "reversed_experience": F.col("experience_min") > F.col("experience_max"),
        "reversed_salary": F.col("salary_min") > F.col("salary_max"),
        "bad_flag": ~coalesce_empty("data_quality_flag").isin(*FLAGS),
        "key_mismatch": F.col("job_id") != expected_key,
    }
    return _explode_failed_checks(postings, failure_conditions)


def offending_tags(
    tags: DataFrame, postings: DataFrame, dictionary: SkillDictionary
) -> DataFrame:
    """Return one row per tag and failed check in `TAG_CHECKS`, with its `check_name`."""
    invalid_keys = (
        tags.groupBy("job_id", "skill")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .join(
            postings.select("job_id", F.lit(True).alias("is_known")), "job_id", "left"
        )
        .filter(F.isnull("is_known") | (F.col("n") > 1))
        .select("job_id", "skill", "first_id", F.isnull("is_known").alias("is_orphan"))
    )
    failure_conditions = {
        "orphan_tag": F.col("is_orphan"),
        "repeated_tag": F.col("id") > F.col("first_id"),
        "unknown_skill": ~F.col("skill").isin(dictionary.skills),
    }
    flagged_tags = lookup_join(tags, materialize(invalid_keys), ["job_id", "skill"])
    return _explode_failed_checks(flagged_tags, failure_conditions).drop(
        "first_id", "is_orphan"
    )


def count_violations(
    violations: DataFrame, checked: DataFrame, checks: tuple[str, ...]
) -> DataFrame:
    """Return `n_bad` and `n_checked` per `check_name`, including checks with no violations."""
    counts = violations.agg(
        *(F.count_if(F.col("check_name") == name).alias(name) for name in checks)
    )
    counts_by_check = counts.unpivot([], list(checks), "check_name", "n_bad")
    return counts_by_check.withColumn("n_checked", row_count(checked))


def reconcile_run_log(runs: DataFrame, postings: DataFrame) -> DataFrame:
    """Reconcile the run log's insert counts with stored posting counts per day and source."""
    expected_total = (
        coalesce_zero("new_added")
        + coalesce_zero("duplicates")
        + coalesce_zero("errors")
    )
    logged = runs.groupBy(F.col("run_date").alias("day"), "source").agg(
        F.count("*").alias("n_runs"),
        F.sum("new_added").alias("n_logged"),
        F.count_if(~F.col("total_found").eqNullSafe(expected_total)).alias(
            "n_unbalanced"
        ),
    )
    stored = postings.groupBy(F.col("date_scraped").alias("day"), "source").agg(
        F.count("*").alias("n_stored")
    )
    status = (
        F.when(F.col("n_runs") == 0, "unlogged")
        .when(F.col("n_stored") < F.col("n_logged"), "store_short")
        .when(F.col("n_stored") > F.col("n_logged"), "log_short")
        .otherwise("ok")
    )
    daily_counts = logged.join(stored, ["day", "source"], "full").fillna(0)
    return daily_counts.select(
        "day",
        "source",
        "n_runs",
        "n_logged",
        "n_stored",
        "n_unbalanced",
        status.alias("status"),
    )


def _explode_failed_checks(
    df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    failed = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
    return df.select(F.explode(failed).alias("check_name"), "*")
