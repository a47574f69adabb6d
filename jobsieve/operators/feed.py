"""Transforms the decoded search feed, which has a sighting each time a search returns a posting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.dates import MICROS_PER_HOUR, epoch_period_index, utc_date
from jobsieve.functions.identity import posting_key
from jobsieve.functions.measures import coalesce_zero
from jobsieve.functions.skills import SkillDictionary
from jobsieve.functions.text import is_non_empty
from jobsieve.operators.arrivals import first_arrivals
from jobsieve.operators.cohort import select_cohort
from jobsieve.operators.enrichment import classify_titles
from jobsieve.operators.quality import assign_flags
from jobsieve.operators.repeats import deduplicate
from jobsieve.operators.search_results import date_created
from jobsieve.rules import DEFAULT_LOCATION, UNKNOWN_COMPANY, QualityRules
from jobsieve.sources.scratch import materialize

SIGHTING_ORDER = ("seen_at", "result_id")


def flatten_results(api_results: DataFrame) -> DataFrame:
    """Flatten feed rows to the postings table's column names, keeping duplicates."""
    df = api_results.select(
        "result_id",
        "seen_at",
        utc_date("seen_at").alias("run_date"),
        "keyword",
        "title",
        F.coalesce("company.display_name", F.lit(UNKNOWN_COMPANY)).alias("company"),
        F.coalesce("location.display_name", F.lit(DEFAULT_LOCATION)).alias("location"),
        F.col("description").alias("description_raw"),
        F.col("redirect_url").alias("url"),
        date_created("created").alias("date_posted"),
        F.col("salary_min").alias("annual_min"),
        F.col("salary_max").alias("annual_max"),
    )
    return df.withColumn(
        "job_id", F.when(_is_usable(), posting_key("title", "company", "url"))
    )


def sightings(api_results: DataFrame) -> DataFrame:
    """Return the flattened rows that identify a posting.

    Duplicates are kept; see `deduplicate_results`.
    """
    return flatten_results(api_results).filter(_is_usable() & F.isnotnull("url"))


def deduplicate_results(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `result_id`, selecting only `columns` just beforehand to limit the shuffle."""
    return deduplicate(df.select("result_id", *columns), "result_id")


def label_outcomes(arrivals: DataFrame, new_arrivals: DataFrame) -> DataFrame:
    """Label each result with an `outcome`: rejected, error, new or duplicate.

    The join key is `result_id`, so a frequently seen posting does not become a hot key.
    """
    outcome = (
        F.when(~F.col("is_usable"), "rejected")
        .when(F.isnull("job_id"), "error")
        .when(F.col("is_new"), "new")
        .otherwise("duplicate")
    )
    return (
        deduplicate_results(
            arrivals.withColumn("is_usable", _is_usable()), "job_id", "is_usable"
        )
        .join(
            new_arrivals.select("result_id", F.lit(True).alias("is_new")),
            "result_id",
            "left",
        )
        .select("result_id", "job_id", outcome.alias("outcome"))
    )


def market_from_feed(
    api_results: DataFrame,
    dictionary: SkillDictionary,
    as_of: date,
    quality_rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Build validated analyst postings with `skills` from a raw feed, bypassing the store."""
    sightings_df = sightings(api_results).select(
        "job_id", *SIGHTING_ORDER, "title", "company", "description_raw", "date_posted"
    )
    postings = materialize(
        classify_titles(first_arrivals(sightings_df, SIGHTING_ORDER))
    )
    cohort = select_cohort(assign_flags(postings, as_of, quality_rules))
    return cohort.withColumn(
        "skills", F.sort_array(dictionary.skills_in("description_raw"))
    )


def keyword_yield(api_results: DataFrame) -> DataFrame:
    """Count each keyword's sightings, postings, and postings it found first or exclusively."""
    keyword_hits = (
        deduplicate_results(sightings(api_results), "job_id", "keyword", "seen_at")
        .groupBy("job_id", "keyword")
        .agg(F.count("*").alias("n"), F.min(F.struct(*SIGHTING_ORDER)).alias("first"))
    )
    posting_window = Window.partitionBy("job_id")
    flagged_hits = keyword_hits.withColumns(
        {
            "is_first": F.col("first") == F.min("first").over(posting_window),
            "is_exclusive": F.count("*").over(posting_window) == 1,
        }
    )
    return flagged_hits.groupBy("keyword").agg(
        F.sum("n").alias("n_sightings"),
        F.count("*").alias("n_postings"),
        F.count_if("is_first").alias("n_first"),
        F.count_if("is_exclusive").alias("n_exclusive"),
    )


def mark_activity(
    postings: DataFrame, api_results: DataFrame, as_of: date, max_idle_days: int = 30
) -> DataFrame:
    """Set `n_sightings`, `last_seen` and `is_active` from the sightings up to `as_of`.

    A `last_seen` value from an earlier feed is never replaced by an older date.
    """
    sighting_stats = (
        deduplicate_results(
            sightings(api_results).filter(F.col("run_date") <= as_of),
            "job_id",
            "run_date",
        )
        .groupBy("job_id")
        .agg(F.count("*").alias("n_sightings"), F.max("run_date").alias("_sighted"))
    )
    date_cols = [
        name for name in ("date_scraped", "last_seen") if name in postings.columns
    ]
    return (
        postings.join(sighting_stats, "job_id", "left")
        .withColumn("n_sightings", coalesce_zero("n_sightings"))
        .withColumn("last_seen", F.greatest("_sighted", *date_cols))
        .withColumn("is_active", F.datediff(F.lit(as_of), "last_seen") <= max_idle_days)
        .drop("_sighted")
    )


def build_partial_sessions(
    distinct_sightings: DataFrame, max_gap_hours: int
) -> DataFrame:
    """Pre-aggregate each posting's sightings into time buckets of `max_gap_hours`.

    No gap within a bucket can end a session, so `merge_sessions` sorts only one row per posting
    and bucket, however often the posting is seen.
    """
    time_bucket = epoch_period_index("seen_at", max_gap_hours).alias("period")
    partial_sessions = distinct_sightings.groupBy("job_id", time_bucket).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count("*").alias("n_sightings"),
    )
    return partial_sessions.drop("period")


def merge_sessions(sessions: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge a posting's partial or full sessions that overlap or are within `max_gap_hours`."""
    window = Window.partitionBy("job_id").orderBy("first_seen", "last_seen")
    max_prior_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_seen") - F.unix_micros(max_prior_end)
    return (
        sessions.withColumn("starts", gap_micros > max_gap_hours * MICROS_PER_HOUR)
        .withColumn("spell", F.count_if("starts").over(window))
        .groupBy("job_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_sightings").alias("n_sightings"),
        )
        .drop("spell")
    )


def _is_usable() -> Column:
    return is_non_empty("title") & is_non_empty("company")
