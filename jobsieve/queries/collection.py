"""Queries for ingesting landed data into the store."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobsieve.config import DEFAULT_CONFIG, Config
from jobsieve.operators import enrichment, feed, listing_cards, search_results
from jobsieve.operators.search_results import PAGE_KEY
from jobsieve.plans import collect, landing, refresh, setup
from jobsieve.plans.result import JobResult
from jobsieve.queries.inputs import (
    DEFAULT_DATE,
    read_dictionary,
    read_repartitioned,
    create_scratch_store,
)
from jobsieve.rules import CARD_ROLES, CARD_WORK_MODES
from jobsieve.sources.landed import read_export, read_table, table_path
from jobsieve.sources.schemas import POSTINGS, RUNS, TAGS
from jobsieve.sources.scratch import scratch_folder

_RANGES = ("experience_min", "experience_max", "salary_min", "salary_max")
_NEW_POSTING = (
    "job_id",
    "run_id",
    "title",
    "company",
    "location",
    "url",
    "description_raw",
    "title_normalized",
    "work_mode",
    *_RANGES,
    "salary_raw",
    "date_posted",
    "date_scraped",
    "source",
    "data_quality_flag",
    "skills",
)


def setup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings, tags and the run log into a new typed store and return its postings."""
    table_names = (POSTINGS, TAGS, RUNS)
    existing = {
        name: read_export(spark, table_path(data_dir, name)) for name in table_names
    }
    store = setup.setup_store(spark, scratch_folder(spark), existing)
    return store.postings().select(
        "id",
        "job_id",
        "title",
        "title_normalized",
        "company",
        "source",
        "date_posted",
        "date_scraped",
        "is_active",
        "data_quality_flag",
        "description_full",
    )


def collect_api_postings(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Ingest the landed search pages into the store and return the new postings."""
    store = create_scratch_store(spark, data_dir, TAGS, RUNS)
    dictionary = read_dictionary(spark, data_dir, config)
    new_postings = collect.collect_api(
        store, table_path(data_dir, "api_pages"), dictionary
    ).rows
    return new_postings.select(*_NEW_POSTING)


def collect_listing_postings(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Ingest the landed job-board pages into the store and return the new postings."""
    store = create_scratch_store(spark, data_dir, TAGS, RUNS)
    dictionary = read_dictionary(spark, data_dir, config)
    new_postings = collect.collect_board(
        store, table_path(data_dir, "listing_pages"), dictionary
    ).rows
    return new_postings.select(*_NEW_POSTING)


def refresh_store_end_to_end(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_DATE,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Ingest, validate, recover full texts, re-tag and report, then summarize each stored posting."""
    return _refresh(spark, data_dir, as_of, config).rows


def refresh_run_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_DATE,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Run an end-to-end refresh and return its ingested, flagged, recovered and tagged counts."""
    return _refresh(spark, data_dir, as_of, config).reports["run_report"]


def audit_landed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed search's stop reason, what was left unread and whether to retry it."""
    pages = read_repartitioned(spark, data_dir, "api_pages")
    return landing.publish_search_audit(pages, scratch_folder(spark))[landing.SEARCHES]


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each feed posting's text and salary, with its validity period."""
    api_results = read_table(spark, data_dir, "api_results")
    return landing.update_history(api_results, scratch_folder(spark))[landing.VERSIONS]


def read_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed search pages into one row per result, up to each search's first bad page."""
    results = _read_results(spark, data_dir, search_results.describe_results)
    return results.select(
        *PAGE_KEY, "pos", "keyword", "title", "redirect_url", "result"
    )


def project_api_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each search result into a posting, or return its rejection reason."""
    return _read_results(spark, data_dir, search_results.project_postings).drop(
        "run_date", "rejected"
    )


def extract_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of every job-board card that has a title and a company."""
    return _read_cards(spark, data_dir).drop("run_date")


def parse_card_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each job-board card's experience and salary into numeric ranges."""
    cards = listing_cards.parse_card_ranges(_read_cards(spark, data_dir))
    return cards.select(*PAGE_KEY, "pos", *_RANGES, "salary_ok")


def classify_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each job-board card's role and work mode using the board's smaller rule set."""
    cards = enrichment.classify_titles(_read_cards(spark, data_dir), CARD_ROLES)
    cards = enrichment.classify_work_mode(cards, CARD_WORK_MODES)
    return cards.select(*PAGE_KEY, "pos", "title_normalized", "work_mode")


def dedupe_arrivals(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Insert the feed's new postings into the store and return the outcome of each result."""
    store = create_scratch_store(spark, data_dir)
    api_results = read_table(spark, data_dir, "api_results")
    return collect.collect_feed(
        store, api_results, read_dictionary(spark, data_dir, config)
    ).rows


def log_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the total, new, duplicate and failed posting counts for each landed run."""
    pages = read_repartitioned(spark, data_dir, "api_pages")
    runs = collect.log_api_runs(create_scratch_store(spark, data_dir), pages).rows
    count_columns = ("total_found", "new_added", "duplicates", "errors")
    return runs.select("run_id", "run_date", "source", "keyword", *count_columns)


def extract_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the required years of experience from each feed result's description."""
    results = enrichment.extract_experience(_read_feed(spark, data_dir))
    return feed.deduplicate_results(results, "experience_min", "experience_max")


def classify_work_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed result as remote, hybrid or on-site."""
    return feed.deduplicate_results(
        enrichment.classify_work_mode(_read_feed(spark, data_dir)), "work_mode"
    )


def normalize_annual_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed result's salary range to lakhs per annum and add a formatted label."""
    results = enrichment.normalize_annual_salary(_read_feed(spark, data_dir))
    return feed.deduplicate_results(results, "salary_min", "salary_max", "salary_raw")


def search_keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings each search keyword finds and measure its overlap with other keywords."""
    return feed.keyword_yield(read_table(spark, data_dir, "api_results"))


def _refresh(
    spark: SparkSession, data_dir: str, as_of: date, config: Config
) -> JobResult:
    return refresh.refresh(
        create_scratch_store(spark, data_dir, TAGS, RUNS),
        api_landing=table_path(data_dir, "api_pages"),
        downloads=table_path(data_dir, "page_fetches"),
        as_of=as_of,
        output=scratch_folder(spark),
        dictionary=read_dictionary(spark, data_dir, config),
        quality_rules=config.quality,
        page_rules=config.pages,
        report_rules=config.reports,
    )


def _read_results(spark: SparkSession, data_dir: str, project: Callable) -> DataFrame:
    return search_results.read_search_results(
        read_repartitioned(spark, data_dir, "api_pages"), project
    )


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_cards.read_cards(
        read_repartitioned(spark, data_dir, "listing_pages")
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.flatten_results(read_table(spark, data_dir, "api_results"))
