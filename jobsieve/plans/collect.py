"""Ingests new postings into the store from landed pages or the decoded feed.

Postings, tags, rejects, run log rows and the processed-pages table are committed atomically.
Processed pages are not parsed again, so collecting a landing folder is idempotent, and
late-arriving pages are added to their run's log row. Pages are parsed before any shuffle, so only
the extracted records are shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.skills import SkillDictionary
from jobsieve.operators import arrivals, enrichment, feed, listing_cards, search_results
from jobsieve.operators.joins import build_bloom_filter, apply_bloom_filter
from jobsieve.operators.ranking import make_ids_consecutive, count_by
from jobsieve.operators.search_results import PAGE_KEY
from jobsieve.operators.tagging import explode_skills, tag_new_postings
from jobsieve.plans.result import JobResult
from jobsieve.rules import API_SOURCE, BOARD_SOURCE
from jobsieve.sources.landed import compute_aggregates, read_landed, spread
from jobsieve.sources.schemas import PAGES, POSTINGS, REJECTS, RUNS, TAGS
from jobsieve.sources.scratch import materialize, materialize_with_metric
from jobsieve.sources.store import Store, conform_to_schema

_RUN_KEY = ["source", "run_id"]


def collect_api(
    store: Store,
    landing: str,
    dictionary: SkillDictionary,
    file_format: str = "parquet",
    retry: bool = False,
) -> JobResult:
    """Ingest a landing folder of `api_pages`. The result rows are the new postings with `skills`.

    With `retry`, the folder's bad pages and the pages skipped after them are reprocessed. This
    recovers their postings once a failed page has been replaced or can be parsed.
    """
    pages = spread(read_landed(store.spark, "api_pages", landing, file_format))
    return collect_api_pages(
        _reopen_searches(store, pages) if retry else store, pages, dictionary
    )


def collect_board(
    store: Store,
    landing: str,
    dictionary: SkillDictionary,
    file_format: str = "parquet",
) -> JobResult:
    """Ingest a landing folder of `listing_pages`. The result rows are the new postings with `skills`."""
    pages = spread(read_landed(store.spark, "listing_pages", landing, file_format))
    return collect_listing_pages(store, pages, dictionary)


def collect_api_pages(
    store: Store, pages: DataFrame, dictionary: SkillDictionary
) -> JobResult:
    """Ingest a DataFrame of API pages, such as a micro-batch. See `collect_api`."""
    parsed, processed = _parse_unseen(store, pages, API_SOURCE, _parse_api_pages)
    bad_pages = search_results.bad_pages(parsed).union(
        processed.filter("is_bad").select(*PAGE_KEY)
    )
    parsed = search_results.with_is_live(parsed, bad_pages)
    return _commit_pages(
        store,
        API_SOURCE,
        parsed,
        processed,
        enrichment.postings_from_results,
        dictionary,
    )


def collect_listing_pages(
    store: Store, pages: DataFrame, dictionary: SkillDictionary
) -> JobResult:
    """Ingest a DataFrame of listing pages (see `collect_board`). Empty pages do not end a search."""
    parsed, processed = _parse_unseen(store, pages, BOARD_SOURCE, _parse_listing_pages)
    parsed = parsed.withColumn("is_live", F.isnotnull("pos"))
    return _commit_pages(
        store,
        BOARD_SOURCE,
        parsed,
        processed,
        enrichment.postings_from_cards,
        dictionary,
    )


def collect_feed(
    store: Store, api_results: DataFrame, dictionary: SkillDictionary
) -> JobResult:
    """Ingest decoded API results, which have no runs to log, and return the `outcome` of each."""
    candidates = materialize(feed.flatten_results(api_results))
    enrich = enrichment.postings_from_results
    new_postings = _new_postings(
        store, candidates, feed.SIGHTING_ORDER, enrich, dictionary
    )
    if not new_postings.isEmpty():
        store = store.numbered()
        store = store.commit(append=_postings_and_tags(store, new_postings))
    outcomes = feed.label_outcomes(candidates, new_postings)
    return JobResult(store, outcomes, {"outcomes": count_by(outcomes, "outcome")})


def log_api_runs(store: Store, pages: DataFrame) -> JobResult:
    """Log ingestion counts for each run in `pages` without inserting its postings.

    Runs that are already logged are skipped. The result rows are the log rows of all runs in `pages`.
    """
    parsed = _parse_api_pages(pages, "job_id", *arrivals.ARRIVAL_ORDER, "reject_reason")
    parsed = search_results.with_is_live(parsed, search_results.bad_pages(parsed))
    new_records = arrivals.new_arrivals(parsed.filter("is_live"), store.postings())
    runs = arrivals.summarize_runs(
        arrivals.count_by_page(parsed, new_records), API_SOURCE
    )
    store, new_runs = store.numbered(), runs.join(store.runs(), _RUN_KEY, "left_anti")
    store = store.commit(append={RUNS: _assign_run_ids(store, new_runs)})
    api_runs = store.runs().filter(F.col("source") == API_SOURCE)
    return JobResult(
        store, api_runs.join(parsed.select("run_id").distinct(), "run_id", "left_semi")
    )


def _reopen_searches(store: Store, pages: DataFrame) -> Store:
    """Mark `pages` whose results were skipped as unprocessed. They have not contributed to any count."""
    processed = store.table(PAGES)
    api_pages = processed.filter(F.col("source") == API_SOURCE)
    skipped = search_results.with_is_live(api_pages, api_pages.filter("is_bad")).filter(
        "NOT is_live"
    )
    to_retry = skipped.join(
        pages.select(*PAGE_KEY).distinct(), list(PAGE_KEY), "left_semi"
    )
    return store.commit(
        replace={PAGES: processed.join(to_retry, ["source", *PAGE_KEY], "left_anti")}
    )


def _parse_api_pages(pages: DataFrame, *columns: str) -> DataFrame:
    def project(results: DataFrame) -> DataFrame:
        postings = arrivals.with_job_id(search_results.project_postings(results))
        return postings.select(*columns or postings.columns)

    return search_results.parse_pages(pages, project)


def _parse_listing_pages(pages: DataFrame) -> DataFrame:
    cards = listing_cards.project_cards(listing_cards.explode_cards(pages))
    return materialize(arrivals.with_job_id(cards))


def _parse_unseen(
    store: Store, pages: DataFrame, source: str, parse: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed rows of new pages and the processed-page entries in the input's run ID range."""
    processed = store.table(PAGES).filter(F.col("source") == source)
    if not store.has_data(PAGES):
        return parse(pages), processed
    run_range = compute_aggregates(
        pages.select("run_id"), first=F.min("run_id"), last=F.max("run_id")
    )
    processed = processed.filter(
        F.col("run_id").between(run_range.get("first"), run_range.get("last"))
    )
    if not compute_aggregates(processed.select(), n=F.count("*")).get("n"):
        return parse(pages), processed.limit(0)
    new_keys = materialize(
        pages.select(*PAGE_KEY).distinct().join(processed, list(PAGE_KEY), "left_anti")
    )
    parsed = parse(apply_bloom_filter(pages, build_bloom_filter(new_keys), PAGE_KEY))
    return materialize(parsed.join(new_keys, list(PAGE_KEY), "left_semi")), processed


def _commit_pages(
    store: Store,
    source: str,
    parsed: DataFrame,
    processed: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    dictionary: SkillDictionary,
) -> JobResult:
    """Commit the `parsed` pages and their new `is_live` records, converted to postings by `enrich`."""
    live_records = parsed.filter("is_live").withColumn("source", F.lit(source))
    new_postings = _new_postings(
        store, live_records, arrivals.ARRIVAL_ORDER, enrich, dictionary
    )
    page_counts = arrivals.count_by_page(parsed, new_postings).withColumn(
        "source", F.lit(source)
    )
    page_counts, min_run_id = materialize_with_metric(
        conform_to_schema(page_counts, PAGES), F.min("run_id")
    )
    all_page_counts = page_counts.unionByName(
        processed.join(page_counts, "run_id", "left_semi")
    )
    runs = arrivals.summarize_runs(all_page_counts, source)
    if min_run_id is None:
        return JobResult(store, new_postings, {"runs": runs})

    store = store.numbered()
    rejects = conform_to_schema(
        live_records.filter(F.isnotnull("reject_reason")), REJECTS
    ).distinct()
    appends = _postings_and_tags(store, new_postings) | {
        PAGES: page_counts,
        REJECTS: rejects,
    }
    if (
        store.runs()
        .filter((F.col("source") == source) & (F.col("run_id") >= min_run_id))
        .isEmpty()
    ):
        store = store.commit(append=appends | {RUNS: _assign_run_ids(store, runs)})
    else:
        store = store.commit(
            append=appends, replace={RUNS: _upsert_run_log(store, runs)}
        )
    return JobResult(store, new_postings, {"runs": runs})


def _new_postings(
    store: Store,
    candidates: DataFrame,
    order_cols: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame],
    dictionary: SkillDictionary,
) -> DataFrame:
    """Enrich and tag only the new records, assigning an increasing `id` in arrival order."""
    new_records = arrivals.new_arrivals(
        candidates, store.postings(), order_cols
    ).orderBy(*order_cols)
    tagged = tag_new_postings(enrich(new_records), dictionary)
    return materialize(tagged.withColumn("id", F.monotonically_increasing_id()))


def _postings_and_tags(store: Store, new_postings: DataFrame) -> dict[str, DataFrame]:
    postings = make_ids_consecutive(new_postings, "id").withColumn(
        "id", F.col("id") + store.next_id(POSTINGS)
    )
    tag_id = F.monotonically_increasing_id() + store.next_id(TAGS)
    tags = explode_skills(new_postings, "job_id").withColumn("id", tag_id)
    return {
        POSTINGS: conform_to_schema(postings, POSTINGS),
        TAGS: conform_to_schema(tags, TAGS),
    }


def _assign_run_ids(store: Store, runs: DataFrame) -> DataFrame:
    new_id = F.monotonically_increasing_id() + store.next_id(RUNS)
    sorted_runs = conform_to_schema(runs, RUNS).sortWithinPartitions(
        "run_date", "run_id"
    )
    return sorted_runs.withColumn("id", F.coalesce("id", new_id))


def _upsert_run_log(store: Store, runs: DataFrame) -> DataFrame:
    """Return the full run log with `runs` upserted. Existing runs keep their `id` and `notes`."""
    run_log = store.runs()
    upserts = runs.join(run_log.select(*_RUN_KEY, "id", "notes"), _RUN_KEY, "left")
    return _assign_run_ids(store, upserts).unionByName(
        run_log.join(runs, _RUN_KEY, "left_anti")
    )
