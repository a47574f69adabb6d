"""Audit how each ingested search terminated and whether it needs a rerun."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.binding import let
from jobsieve.functions.json_values import get_json_field
from jobsieve.functions.measures import coalesce_zero
from jobsieve.operators.search_results import (
    PAGE_KEY,
    SEARCH_KEY,
    materialize_parsed,
    with_is_live,
)
from jobsieve.rules import SEARCH_PAGE_LIMIT

_FAILURES = ("no_answer", "unauthorized", "http_error", "bad_body")


def audit_searches(
    api_pages: DataFrame, page_limit: int = SEARCH_PAGE_LIMIT
) -> DataFrame:
    """Summarize each search: page count, `ending`, and results before and after its first bad page.

    A search with no bad page has either reached `page_limit` or is still open. `needs_rerun` is set
    if a search failed or a page is missing. Duplicate pages are counted once, and response bodies
    are never shuffled.
    """
    outcome = let(get_json_field(F.col("body"), "results"), _classify_page).alias(
        "verdict"
    )
    classified = materialize_parsed(
        api_pages, lambda df: df.select(*PAGE_KEY, "keyword", outcome)
    )
    pages = classified.select(*PAGE_KEY, "keyword", "verdict.*").distinct()
    bad_page = F.when(F.isnotnull("ending"), F.col("page"))
    default_ending = F.when(F.max("page") >= page_limit, "page_limit").otherwise("open")
    n_missing = F.greatest(F.max("page"), F.lit(0)) - F.count_if(F.col("page") > 0)
    searches = (
        with_is_live(pages, classified.filter(F.isnotnull("verdict.ending")))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.min_by("keyword", "page").alias("keyword"),
            F.count("*").alias("n_pages"),
            n_missing.alias("n_missing"),
            F.min(bad_page).alias("stop_page"),
            F.coalesce(F.min_by("ending", bad_page), default_ending).alias("ending"),
            coalesce_zero(F.sum(F.when(F.col("is_live"), F.col("n_results")))).alias(
                "n_read"
            ),
            coalesce_zero(F.sum(F.when(~F.col("is_live"), F.col("n_results")))).alias(
                "n_unread"
            ),
        )
    )
    needs_rerun = (F.col("n_missing") > 0) | F.col("ending").isin(*_FAILURES)
    return searches.withColumn("needs_rerun", needs_rerun)


def _classify_page(results: Column) -> Column:
    """Return the page's usable `n_results` and, if it has none, the stop reason as `ending`."""
    status = F.col("status")
    size = F.array_size(F.try_variant_get(results, "$", "array<variant>"))
    stop_reason = (
        F.when(status.isNull(), "no_answer")
        .when(status == 401, "unauthorized")
        .when(status != 200, "http_error")
        .when(F.is_variant_null(results) | (size == 0), "exhausted")
        .when(size.isNull(), "bad_body")
    )
    return F.struct(
        F.when(status == 200, size).alias("n_results"), stop_reason.alias("ending")
    )
