"""Streaming jobs that write to the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsieve.functions.skills import SkillDictionary
from jobsieve.operators import full_text
from jobsieve.operators.joins import build_bloom_filter, apply_bloom_filter
from jobsieve.operators.repeats import deduplicate
from jobsieve.plans.collect import collect_api_pages, collect_listing_pages
from jobsieve.rules import PageRules
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import STREAMED_TEXTS, Store
from jobsieve.streaming.runner import MicroBatch, UpsertTable, start

CANDIDATES = "text_candidates"
CANDIDATE_FILTER = "text_candidate_sieve"
PROGRESS = UpsertTable("text_progress", ["job_id"])
TEXTS = UpsertTable(STREAMED_TEXTS, ["job_id"])
TABLES = (PROGRESS, TEXTS)


def start_api_ingest(
    api_pages: DataFrame,
    store: Store,
    dictionary: SkillDictionary,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest API search pages as they land, using the same logic as the batch job.

    The store holds the deduplication state, so keys never expire and replayed or redelivered
    batches are idempotent.
    """

    def process_batch(batch: MicroBatch) -> None:
        collect_api_pages(Store(batch.snapshot), batch.rows, dictionary)

    return start(api_pages, "api_ingest", store.snapshot.root, process_batch, interval)


def start_board_ingest(
    listing_pages: DataFrame,
    store: Store,
    dictionary: SkillDictionary,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest job-board pages as they land, with the same guarantees as `start_api_ingest`."""

    def process_batch(batch: MicroBatch) -> None:
        collect_listing_pages(Store(batch.snapshot), batch.rows, dictionary)

    return start(
        listing_pages, "board_ingest", store.snapshot.root, process_batch, interval
    )


def start_text_merge(
    page_fetches: DataFrame,
    store: Store,
    rules: PageRules = PageRules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the full text of postings as page fetches arrive.

    The candidates are the postings that needed full text when the stream first started. Each gets
    the text of its earliest accepted attempt, even if that arrives last, and a failed attempt never
    erases existing text. Fetches for other postings are filtered out before they are parsed or
    added to state.
    """
    snapshot = store.latest().snapshot
    if CANDIDATES not in snapshot.tables:
        candidates = full_text.fetch_candidates(store.postings(), rules)
        snapshot = snapshot.commit(replace={CANDIDATES: candidates.select("job_id")})
    if CANDIDATE_FILTER not in snapshot.tables:
        snapshot = snapshot.commit(
            replace={CANDIDATE_FILTER: build_bloom_filter(snapshot.read(CANDIDATES))}
        )
    candidate_fetches = apply_bloom_filter(
        page_fetches, snapshot.read(CANDIDATE_FILTER), ["job_id"]
    )
    attempts = full_text.classify_attempts(candidate_fetches, rules).select(
        "job_id", *full_text.ATTEMPT_ORDER, "ok", "reason", "text"
    )
    unique_attempts = deduplicate(attempts, "fetch_id")
    return start(
        unique_attempts, "text_merge", store.snapshot.root, _merge_attempts, interval
    )


def read_merged_texts(store: Store) -> DataFrame:
    """Return the attempt count and accepted fetch for each posting `start_text_merge` processed."""
    texts = store.postings().select("job_id", "description_full")
    text_col = F.when(F.isnotnull("fetch_id"), F.col("description_full")).alias(
        "description_full"
    )
    progress = PROGRESS.read(store.snapshot)
    return progress.join(texts, "job_id").select(
        "job_id", "n_attempts", "fetch_id", text_col
    )


def _merge_attempts(batch: MicroBatch) -> None:
    batch_summary = materialize(
        full_text.summarize_attempts(batch.rows).select(
            "job_id", "n_attempts", "accepted.*"
        )
    )
    candidates = apply_bloom_filter(
        batch.snapshot.read(CANDIDATES),
        build_bloom_filter(batch_summary.select("job_id")),
        ["job_id"],
    )
    # The progress table stores no text, so the earliest attempt has text only if it is in this batch.
    accepted_attempt = F.when(
        F.isnotnull("fetch_id"), F.struct(*full_text.ATTEMPT_ORDER, "text")
    )
    merged = materialize(
        PROGRESS.with_current(batch.snapshot, batch_summary)
        .groupBy("job_id")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.min(accepted_attempt).alias("earliest"),
        )
        .join(candidates, "job_id", "left_semi")
        .select("job_id", "n_attempts", "earliest.*")
    )
    texts = merged.filter(F.isnotnull("text")).select("job_id", "text")
    batch.upsert((PROGRESS, merged.drop("text")), (TEXTS, texts))
