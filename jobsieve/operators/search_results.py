"""Parse raw JSON pages from the search API and flatten them into postings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.dates import iso_date
from jobsieve.functions.json_values import (
    as_number,
    as_object,
    as_string,
    get_json_field,
    as_string_or_default,
)
from jobsieve.functions.text import is_non_empty
from jobsieve.rules import DEFAULT_LOCATION, UNKNOWN_COMPANY
from jobsieve.session import setting
from jobsieve.sources.scratch import materialize

SEARCH_KEY = ("run_id", "keyword_seq")
PAGE_KEY = (*SEARCH_KEY, "page")

# JSON keys extracted from a search result to build a posting.
_RESULT_KEYS = (
    "title",
    "company",
    "location",
    "description",
    "redirect_url",
    "created",
    "salary_min",
    "salary_max",
)


def parse_pages(
    api_pages: DataFrame, project: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse each page once, before any shuffle, then apply `project` and materialize the output.

    `project` receives one row per result: the variant `result` and its index `pos` in the page. A
    bad page (failed request, invalid JSON or no results) yields one row with a null `pos`.
    Duplicates are kept.
    """
    results = F.when(
        F.col("status") == 200,
        get_json_field(F.col("body"), "results", "array<variant>"),
    )
    exploded = F.posexplode_outer(results).alias("pos", "result")
    return materialize_parsed(
        api_pages,
        lambda pages: project(pages.select(*PAGE_KEY, "run_date", "keyword", exploded)),
    )


def materialize_parsed(
    pages: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `parse` and materialize the output, allowing duplicate JSON keys (last value wins).

    By default Spark rejects the whole document, which would terminate a search at a valid page. The
    config is read at both planning and execution time, so both must happen while it is set.
    """
    with setting(pages.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return materialize(parse(pages))


def bad_pages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnull("pos")).select(*PAGE_KEY)


def with_is_live(df: DataFrame, bad_pages_df: DataFrame) -> DataFrame:
    """Add `is_live`: true unless the row is on or after the first bad page, which ends its search."""
    stop_pages = materialize(
        bad_pages_df.groupBy(*SEARCH_KEY).agg(F.min("page").alias("_end"))
    )
    is_live = F.isnull("_end") | (F.col("page") < F.col("_end"))
    return (
        df.join(stop_pages, list(SEARCH_KEY), "left")
        .withColumn("is_live", is_live)
        .drop("_end")
    )


def read_search_results(
    api_pages: DataFrame,
    project: Callable[[DataFrame], DataFrame] = lambda results: results,
) -> DataFrame:
    """Return the deduplicated output of `parse_pages`, up to each search's first bad page."""
    parsed = parse_pages(api_pages, project)
    live_results = (
        with_is_live(parsed, bad_pages(parsed)).filter("is_live").drop("is_live")
    )
    return live_results.dropDuplicates([*PAGE_KEY, "pos"])


def describe_results(results: DataFrame) -> DataFrame:
    """Extract each result's `title` and `redirect_url`, and serialize `result` to JSON."""
    fields = as_object(F.col("result"), "title", "redirect_url")
    return results.withColumns(
        {
            "title": as_string(fields["title"]),
            "redirect_url": as_string(fields["redirect_url"]),
            "result": F.to_json("result"),
        }
    )


def project_postings(results: DataFrame) -> DataFrame:
    """Flatten results into postings. Defaults apply to missing keys, but not to JSON nulls.

    An invalid result gets a `reject_reason`, its JSON in `rejected`, and null posting fields.
    """
    fields = F.col("fields")
    parsed = results.withColumn(
        "fields", as_object(F.col("result"), *_RESULT_KEYS)
    ).withColumns(
        {
            "title": as_string(fields["title"]),
            "company": _display_name(fields["company"], UNKNOWN_COMPANY),
            "created": as_string_or_default(fields["created"], ""),
        }
    )
    location = fields["location"]
    reject_reason = (
        F.when(~is_non_empty("title"), "title")
        .when(~is_non_empty("company"), "company")
        .when(
            location.isNotNull() & as_object(location, "display_name").isNull(),
            "location",
        )
        .when(F.isnull("created"), "created")
    )
    posting_cols = {
        "title": F.col("title"),
        "company": F.col("company"),
        "location": _display_name(location, DEFAULT_LOCATION),
        "description_raw": as_string_or_default(fields["description"], ""),
        "url": as_string_or_default(fields["redirect_url"], ""),
        "date_posted": date_created("created", F.col("run_date")),
        "annual_min": as_number(fields["salary_min"]),
        "annual_max": as_number(fields["salary_max"]),
    }
    is_valid = F.isnull("reject_reason")
    return parsed.withColumn("reject_reason", reject_reason).select(
        *PAGE_KEY,
        "pos",
        "run_date",
        "reject_reason",
        F.when(~is_valid, F.to_json("result")).alias("rejected"),
        *(F.when(is_valid, value).alias(name) for name, value in posting_cols.items()),
    )


def date_created(created: Column | str, default: Column | None = None) -> Column:
    """Return the date of an ISO timestamp in its own time zone, or `default` if it is missing."""
    created_date = iso_date(F.left(created, F.lit(len("yyyy-mm-dd"))))
    return F.when(is_non_empty(created), created_date).otherwise(default)


def _display_name(value: Column, default: str) -> Column:
    fields = as_object(value, "display_name")
    return F.when(value.isNull(), default).when(
        fields.isNotNull(), as_string_or_default(fields["display_name"], default)
    )
