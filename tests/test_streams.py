"""Streaming results match batch results regardless of batching, order, duplicates or restarts."""

import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from jobsieve.plans import collect
from jobsieve.plans.setup import compact_store, setup_store
from jobsieve.queries import streams, streams_sql
from jobsieve.sources.landed import stream_landed
from jobsieve.sources.schemas import POSTINGS, STORE_SCHEMAS
from jobsieve.sources.snapshots import Snapshot
from jobsieve.sources.store import STREAMED_TEXTS
from jobsieve.streaming import ingest, monitors
from jobsieve.streaming.runner import MicroBatch
from tests.support import (
    assert_same_rows,
    make_posting,
    read_rows,
    run_sql,
    stop_at_commit,
    table,
    write_table,
)

NOON = datetime(2024, 2, 20, 12, tzinfo=UTC)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write batches to the landing directory, running the stream to completion after each.

    The second batch fails once before its commit, and the third fails once just after its commit.
    """

    def run_batches(table_name, batches, start_query):
        landing_dir = tmp_path / "landing"
        for batch_id, batch in enumerate(batches):
            write_table(landing_dir / f"{batch_id}.parquet", table_name, batch)
            if batch_id in (1, 2):
                with stop_at_commit(after=batch_id == 2):
                    start_query(
                        stream_landed(spark, table_name, str(landing_dir))
                    ).awaitTermination()
            start_query(
                stream_landed(spark, table_name, str(landing_dir))
            ).awaitTermination()

    return run_batches


def split_into_thirds(rows: list) -> list[list]:
    shuffled = random.Random(3).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


@pytest.mark.parametrize("name", ["health", "demand", "spells", "alerts"])
def test_monitor_matches_reference_sql(
    spark, odd_dir, dictionary, deliver, tmp_path, name
):
    output = str(tmp_path / "output")
    source, start_query, live_table, reference_sql = {
        "health": (
            "page_fetches",
            lambda df: monitors.start_fetch_health(df, output),
            monitors.FETCH_HEALTH,
            streams_sql.STREAM_FETCH_HEALTH,
        ),
        "demand": (
            "api_results",
            lambda df: monitors.start_skill_demand(df, output, dictionary),
            monitors.SKILL_DEMAND,
            streams_sql.STREAM_DAILY_SKILL_DEMAND,
        ),
        "spells": (
            "api_results",
            lambda df: monitors.start_listing_spells(df, output),
            monitors.LISTING_SESSIONS,
            streams_sql.STREAM_LISTING_SPELLS,
        ),
        "alerts": (
            "jobs",
            lambda df: monitors.start_repeat_poster_alerts(df, output),
            monitors.ALERTS,
            streams_sql.STREAM_REPEAT_POSTER_ALERTS,
        ),
    }[name]
    deliver(source, split_into_thirds(read_rows(odd_dir, source)), start_query)
    assert_same_rows(
        live_table.read(Snapshot.latest(spark, output)),
        run_sql(reference_sql, odd_dir).to_pylist(),
    )


def test_late_event_merges_two_sessions(spark, deliver, tmp_path):
    def make_event(weeks):
        seen_at = NOON + timedelta(weeks=weeks)
        return {
            "result_id": weeks,
            "seen_at": seen_at,
            "title": "Analyst",
            "redirect_url": "u",
        }

    output = str(tmp_path / "output")
    batches = [
        [make_event(0), make_event(2)],
        [make_event(1), make_event(0)],
    ]
    deliver(
        "api_results", batches, lambda df: monitors.start_listing_spells(df, output)
    )
    assert [
        row.n_sightings
        for row in monitors.LISTING_SESSIONS.read(
            Snapshot.latest(spark, output)
        ).collect()
    ] == [3]


@pytest.mark.parametrize(
    "name, start, job",
    [
        ("api_pages", ingest.start_api_ingest, collect.collect_api),
        ("listing_pages", ingest.start_board_ingest, collect.collect_board),
    ],
)
def test_streaming_ingest_matches_batch_job(
    odd_dir, new_store, dictionary, deliver, name, start, job
):
    pages = read_rows(odd_dir, name)
    store = new_store()
    runs = sorted({(page["run_date"], page["run_id"]) for page in pages})
    batches = [
        [page for page in pages if page["run_id"] == run_id] for _, run_id in runs
    ]
    deliver(name, [*batches, batches[0]], lambda df: start(df, store, dictionary))

    stream_store = store.latest()
    batch_store = job(new_store(), f"{odd_dir}/{name}.parquet", dictionary).store
    assert_same_rows(stream_store.postings(), batch_store.postings())
    for table_name in STORE_SCHEMAS:
        assert_same_rows(
            stream_store.table(table_name).drop("id"),
            batch_store.table(table_name).drop("id"),
        )


def test_text_merge_is_independent_of_batching(spark, odd_dir, new_store, deliver):
    store = new_store()
    batches = split_into_thirds(read_rows(odd_dir, "page_fetches"))
    deliver("page_fetches", batches, lambda df: ingest.start_text_merge(df, store))
    assert_same_rows(
        ingest.read_merged_texts(store.latest()),
        streams.stream_full_text_merge(spark, odd_dir),
    )


def test_text_merge_keeps_earliest_text_across_compaction_and_failed_fetches(
    spark, deliver, tmp_path
):
    def make_fetch(hour, html):
        fetched_at = NOON + timedelta(hours=hour)
        return {
            "fetch_id": hour,
            "job_id": "job0001",
            "fetched_at": fetched_at,
            "status": 200,
            "html": html,
        }

    def start_query(df):
        return ingest.start_text_merge(df, compact_store(store.latest()))

    def run_batch(batch_id, rows):
        write_table(tmp_path / "landing" / f"{batch_id}.parquet", "page_fetches", rows)
        start_query(
            stream_landed(spark, "page_fetches", str(tmp_path / "landing"))
        ).awaitTermination()
        return store.latest().postings().first().description_full[0]

    store = setup_store(
        spark,
        str(tmp_path / "store"),
        {POSTINGS: table(spark, POSTINGS, [make_posting(1)])},
    )
    batches = [
        [make_fetch(5, "a" * 300)],
        [make_fetch(1, ""), make_fetch(6, "b" * 300)],
        [make_fetch(2, "c" * 300)],
    ]
    assert [run_batch(batch_id, rows) for batch_id, rows in enumerate(batches)] == [
        "a",
        "a",
        "c",
    ]
    compacted = compact_store(store.latest())
    assert STREAMED_TEXTS not in compacted
    assert tuple(ingest.read_merged_texts(compacted).first()) == (
        "job0001",
        4,
        2,
        "c" * 300,
    )


def test_live_table_is_compacted_before_exceeding_max_folders(spark, tmp_path):
    live_table = replace(monitors.FETCH_HEALTH, key=["id"], max_folders=2)
    for batch_id in range(5):
        df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        MicroBatch(df, Snapshot.latest(spark, str(tmp_path)), "test", batch_id).upsert(
            (live_table, df)
        )
        assert len(Snapshot.latest(spark, str(tmp_path)).paths(live_table.name)) <= 2
    current_df = live_table.read(Snapshot.latest(spark, str(tmp_path)))
    assert dict(current_df.collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}


def test_missing_checkpoint_fails_instead_of_skipping_input(spark, odd_dir, tmp_path):
    Snapshot.latest(spark, str(tmp_path)).commit(marks={monitors.FETCH_HEALTH.name: 5})
    fetches_df = stream_landed(spark, "page_fetches", f"{odd_dir}/page_fetches.parquet")
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        monitors.start_fetch_health(fetches_df, str(tmp_path)).awaitTermination()


def test_most_duplicates_are_dropped_before_stateful_operator(spark, tmp_path):
    duplicates = [{"fetch_id": 1, "fetched_at": NOON, "status": 200}] * 30_000
    landing_path = write_table(tmp_path / "landing.parquet", "page_fetches", duplicates)
    output = str(tmp_path / "output")
    query = monitors.start_fetch_health(
        stream_landed(spark, "page_fetches", landing_path), output
    )
    query.awaitTermination()
    metrics = [operator.customMetrics for operator in query.lastProgress.stateOperators]
    assert (
        0
        < sum(op_metrics.get("numDroppedDuplicateRows", 0) for op_metrics in metrics)
        < 10
    )
    assert (
        monitors.FETCH_HEALTH.read(Snapshot.latest(spark, output)).first().n_attempts
        == 1
    )


def test_text_merge_keeps_state_only_for_stored_postings_missing_text(spark, tmp_path):
    jobs_df = table(
        spark, POSTINGS, [make_posting(1), make_posting(2, description_full="kept")]
    )
    store = setup_store(spark, str(tmp_path / "store"), {POSTINGS: jobs_df})
    fetches = [
        {"fetch_id": n, "job_id": f"job{n:04d}", "fetched_at": NOON} for n in range(500)
    ]
    landing_path = write_table(tmp_path / "landing.parquet", "page_fetches", fetches)
    query = ingest.start_text_merge(
        stream_landed(spark, "page_fetches", landing_path), store
    )
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1]
