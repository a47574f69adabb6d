"""Derives a posting's role, work mode, experience and salary during ingestion or backfill."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve import rules
from jobsieve.functions.salary import lakhs, format_salary_range
from jobsieve.functions.wording import experience_in_prose, role_of, work_mode_of
from jobsieve.rules import LabelRule


def classify_titles(
    rows: DataFrame, roles: Sequence[LabelRule] = rules.ROLES
) -> DataFrame:
    """Derive `title_normalized` from `title`."""
    return rows.withColumn("title_normalized", role_of("title", roles))


def classify_work_mode(
    rows: DataFrame, modes: Sequence[LabelRule] = rules.WORK_MODES
) -> DataFrame:
    """Derive `work_mode` from `title` and `description_raw`."""
    return rows.withColumn("work_mode", work_mode_of("title", "description_raw", modes))


def extract_experience(rows: DataFrame) -> DataFrame:
    """Parse `experience_min` and `experience_max` from `description_raw`."""
    return (
        rows.withColumn("_years", experience_in_prose("description_raw"))
        .withColumns(
            {
                "experience_min": F.col("_years.min"),
                "experience_max": F.col("_years.max"),
            }
        )
        .drop("_years")
    )


def normalize_annual_salary(rows: DataFrame) -> DataFrame:
    """Convert `annual_min` and `annual_max`, in rupees, to the store's three salary columns."""
    bounds = {
        "salary_min": lakhs(F.col("annual_min")),
        "salary_max": lakhs(F.col("annual_max")),
    }
    label = format_salary_range(F.col("salary_min"), F.col("salary_max"))
    return (
        rows.withColumns(bounds)
        .withColumn("salary_raw", label)
        .drop("annual_min", "annual_max")
    )


def postings_from_results(arrivals: DataFrame) -> DataFrame:
    """Enrich incoming search API records to match the postings table schema."""
    return (
        arrivals.transform(classify_titles)
        .transform(classify_work_mode)
        .transform(extract_experience)
        .transform(normalize_annual_salary)
        .withColumns({"experience_raw": F.lit(""), "skills_raw": F.lit("")})
        .withColumns(_new_posting_defaults(rules.API_SOURCE))
    )


def postings_from_cards(arrivals: DataFrame) -> DataFrame:
    """Enrich incoming job board cards, defaulting the posting date and location they lack."""
    return (
        arrivals.transform(classify_titles, rules.CARD_ROLES)
        .transform(classify_work_mode, rules.CARD_WORK_MODES)
        .withColumns(
            {
                "location": F.lit(rules.DEFAULT_LOCATION),
                "date_posted": F.col("run_date"),
            }
        )
        .withColumns(_new_posting_defaults(rules.BOARD_SOURCE))
    )


def reclassify_titles(
    postings: DataFrame, roles: Sequence[LabelRule] = rules.ROLES
) -> DataFrame:
    """Reclassify titles with the current rules and flag postings with a new role as `changed`."""
    return (
        classify_titles(
            postings.withColumn("_before", F.col("title_normalized")), roles
        )
        .withColumn("changed", ~F.col("title_normalized").eqNullSafe(F.col("_before")))
        .drop("_before")
    )


def backfill_experience(postings: DataFrame) -> DataFrame:
    """Backfill missing experience from `description_full`, recording provenance in `origin`."""
    is_stored = F.isnotnull("experience_min") | F.isnotnull("experience_max")
    is_extracted = F.isnotnull("_years.min") | F.isnotnull("_years.max")
    origin = (
        F.when(is_stored, "stored").when(is_extracted, "full_text").otherwise("none")
    )
    return (
        postings.withColumn("_text", F.when(~is_stored, F.col("description_full")))
        .withColumn("_years", experience_in_prose("_text"))
        .withColumns(
            {
                "origin": origin,
                "experience_min": F.coalesce("experience_min", "_years.min"),
                "experience_max": F.coalesce("experience_max", "_years.max"),
            }
        )
        .drop("_text", "_years")
    )


def _new_posting_defaults(source: str) -> dict[str, Column]:
    return {
        "source": F.lit(source),
        "date_scraped": F.col("run_date"),
        "is_active": F.lit(True),
        "data_quality_flag": F.lit(rules.CLEAN),
    }
