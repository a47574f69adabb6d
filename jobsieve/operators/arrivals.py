"""Deduplicate collected results to find new postings, and compute ingestion metrics.

An arrival is a search result or card with a `job_id`. The `job_id` is null if the row has a
`reject_reason` or has no URL. A missing URL counts as an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.identity import posting_key
from jobsieve.operators.joins import build_bloom_filter, apply_bloom_filter
from jobsieve.operators.search_results import PAGE_KEY

ARRIVAL_ORDER = ("run_date", *PAGE_KEY, "pos")

# A run's log row covers all of its searches.
ALL_KEYWORDS = "all keywords"

_COUNTS = ("total_found", "new_added", "errors")


def with_job_id(projected: DataFrame) -> DataFrame:
    """Add `job_id` to projected results or cards."""
    key = posting_key("title", "company", "url")
    return projected.withColumn("job_id", F.when(F.isnull("reject_reason"), key))


def first_arrivals(
    arrivals: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the earliest arrival per `job_id`, deduplicating in each task before the shuffle."""
    value_columns = [name for name in arrivals.columns if name != "job_id"]
    return (
        arrivals.groupBy("job_id")
        .agg(F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("first"))
        .filter(F.isnotnull("job_id"))
        .select("job_id", "first.*")
    )


def new_arrivals(
    arrivals: DataFrame, stored: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the earliest arrival per `job_id` not in `stored`. `arrivals` is read more than once.

    A Bloom filter prunes the stored keys before the shuffle, so only about a batch's worth is
    shuffled. The remaining keys sort ahead of all arrivals, so they win the deduplication.
    """
    existing_keys = apply_bloom_filter(
        stored.select("job_id"),
        build_bloom_filter(arrivals.select("job_id")),
        ["job_id"],
    )
    combined = arrivals.withColumn("is_new", F.lit(True)).unionByName(
        existing_keys.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    return (
        first_arrivals(combined, ["is_new", *order_by]).filter("is_new").drop("is_new")
    )


def count_by_page(parsed: DataFrame, new_postings: DataFrame) -> DataFrame:
    """Return `run_date`, `is_bad`, `total_found`, `new_added` and `errors` for each page.

    Rejected and non-live rows are excluded from the counts. Each copy of a duplicated page has
    exactly one row with a zero or null `pos`, so dividing by their number counts the page once.
    """

    def count_per_copy(condition: Column) -> Column:
        return (F.count_if(condition) / F.count_if("opens_copy")).cast("long")

    is_accepted = F.col("is_live") & F.isnotnull("pos") & F.isnull("reject_reason")
    combined = parsed.withColumn("opens_copy", F.zeroifnull("pos") == 0).unionByName(
        new_postings.select(*PAGE_KEY, F.lit(True).alias("is_new")),
        allowMissingColumns=True,
    )
    return combined.groupBy(*PAGE_KEY).agg(
        F.min("run_date").alias("run_date"),
        F.max("pos").isNull().alias("is_bad"),
        count_per_copy(is_accepted).alias("total_found"),
        F.count_if("is_new").alias("new_added"),
        count_per_copy(is_accepted & F.isnull("job_id")).alias("errors"),
    )


def summarize_runs(page_counts: DataFrame, source: str) -> DataFrame:
    """Aggregate page counts into one log row per run, including runs with no results."""
    runs = page_counts.groupBy("run_id").agg(
        F.min("run_date").alias("run_date"),
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    return runs.select(
        "run_id",
        "run_date",
        F.lit(source).alias("source"),
        F.lit(ALL_KEYWORDS).alias("keyword"),
        "total_found",
        "new_added",
        (F.col("total_found") - F.col("new_added") - F.col("errors")).alias(
            "duplicates"
        ),
        "errors",
    )
