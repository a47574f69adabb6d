"""Test that table rewrite jobs are atomic and idempotent, and modify only their target columns."""

from datetime import timedelta

import pytest

from jobsieve.operators.findings import finding_tables
from jobsieve.plans import curate, publish
from jobsieve.plans.refresh import refresh
from jobsieve.plans.setup import compact_store
from jobsieve.queries import market, market_sql
from jobsieve.sources.landed import read_table
from jobsieve.sources.snapshots import Snapshot
from jobsieve.sources.store import ACTIVITY
from tests.support import TODAY, assert_same_rows, contents, run_sql, stop_at_commit

CHANGED_COLUMNS = {
    "validate": ["data_quality_flag"],
    "recover_full_texts": ["description_full"],
    "retag": [],
    "reclassify": ["title_normalized"],
    "backfill_experience": ["experience_min", "experience_max"],
    "mark_inactive": ["is_active", "last_seen"],
}


@pytest.mark.parametrize("name, changed", CHANGED_COLUMNS.items())
def test_job_is_atomic_idempotent_and_preserves_other_columns(
    spark, odd_dir, new_store, dictionary, name, changed
):
    job_args = {
        "validate": [TODAY],
        "recover_full_texts": [read_table(spark, odd_dir, "page_fetches")],
        "retag": [dictionary],
        "mark_inactive": [read_table(spark, odd_dir, "api_results"), TODAY],
    }

    def run_job(store):
        return getattr(curate, name)(store, *job_args.get(name, []))

    initial_store = new_store()
    with stop_at_commit():
        run_job(initial_store)
    assert initial_store.latest() == initial_store

    result = run_job(initial_store)
    store = initial_store.latest()
    assert store == result.store and contents(store) != contents(initial_store)
    assert_same_rows(
        store.postings().drop(*changed), initial_store.postings().drop(*changed)
    )
    raw_df = read_table(spark, odd_dir, "jobs").drop(*changed)
    assert_same_rows(store.snapshot.read("jobs").select(raw_df.columns), raw_df)
    assert result.reports and not any(
        report.isEmpty() for report in result.reports.values()
    )
    assert contents(run_job(store).store) == contents(store)


def test_retag_assigns_unique_ids(new_store, dictionary):
    tags_df = curate.retag(new_store(), dictionary).store.tags()
    assert tags_df.select("id").dropna().distinct().count() == tags_df.count()


def test_mark_inactive_preserves_last_seen_from_earlier_feed(spark, odd_dir, new_store):
    feed_df = read_table(spark, odd_dir, "api_results")
    first_run = curate.mark_inactive(new_store(), feed_df, TODAY)
    second_run = curate.mark_inactive(
        first_run.store, feed_df.limit(0), TODAY + timedelta(days=31)
    )
    assert_same_rows(
        second_run.rows.select("job_id", "last_seen"),
        first_run.rows.select("job_id", "last_seen"),
    )
    assert second_run.rows.filter("is_active").isEmpty()


def test_activity_is_preserved_by_rewrites_and_merged_by_compaction(
    spark, odd_dir, new_store
):
    result = curate.mark_inactive(
        new_store(), read_table(spark, odd_dir, "api_results"), TODAY
    )
    expected_df = result.rows.drop("n_sightings")
    rewritten = curate.reclassify(result.store).store
    compacted = compact_store(rewritten)
    for store in (result.store, rewritten, compacted):
        assert_same_rows(store.postings().select(expected_df.columns), expected_df)
    assert ACTIVITY not in compacted
    assert not any(
        ACTIVITY in path for path in rewritten.postings().select("title").inputFiles()
    )


def test_refresh_interrupted_at_each_stage_matches_uninterrupted_run(
    spark, odd_dir, new_store, dictionary, tmp_path
):
    def run_refresh(store):
        input_paths = (
            f"{odd_dir}/{name}.parquet" for name in ("api_pages", "page_fetches")
        )
        return refresh(
            store.latest(), *input_paths, TODAY, str(tmp_path), dictionary
        ).store

    baseline_store = run_refresh(new_store())
    interrupted_store = new_store()
    for n_commits in (1, 1, 2):
        with stop_at_commit(n_commits, after=True):
            run_refresh(interrupted_store)
    assert contents(run_refresh(interrupted_store)) == contents(baseline_store)
    assert {"findings", "health", "tag_coverage"} <= Snapshot.latest(
        spark, str(tmp_path)
    ).tables.keys()


def test_published_findings_match_reference_sql(spark, odd_dir, new_store, tmp_path):
    publish.publish_findings(new_store(), str(tmp_path))
    published = Snapshot.latest(spark, str(tmp_path))
    for name in finding_tables():
        expected = run_sql(getattr(market_sql, name.upper()), odd_dir)
        assert_same_rows(published.read(name), expected.to_pylist())


def test_dashboard_refresh_replaces_extract_atomically(spark, new_store, tmp_path):
    store, output = new_store(), str(tmp_path)
    old_count = publish.publish_dashboard(store, output).rows.count()
    store = curate.validate(store, TODAY).store
    with stop_at_commit():
        publish.publish_dashboard(store, output)
    assert (
        Snapshot.latest(spark, output).read("market_kpis").first().n_postings
        == old_count
    )

    tables = publish.publish_dashboard(store, output).reports
    assert (
        old_count
        != tables["postings"].count()
        == tables["market_kpis"].first().n_postings
    )
    stored_tags_df = market.cohort_tags(spark, store.snapshot.root)
    assert_same_rows(tables["posting_skills"], stored_tags_df.select("job_id", "skill"))


def test_audit_reports_violations_without_modifying_store(
    new_store, dictionary, tmp_path
):
    store = new_store()
    tables = publish.audit_integrity(store, str(tmp_path), dictionary).reports
    violations_df = tables["offending_tags"].unionByName(
        tables["offending_postings"], True
    )
    counts_df = (
        tables["integrity"]
        .filter("n_bad > 0")
        .selectExpr("check_name", "n_bad AS count")
    )
    assert_same_rows(violations_df.groupBy("check_name").count(), counts_df)
    raw_df = store.snapshot.read("jobs")
    bad_dates_df = (
        tables["offending_postings"]
        .filter("check_name = 'bad_date'")
        .select(raw_df.columns)
    )
    assert not bad_dates_df.filter("date_posted IS NOT NULL").isEmpty()
    assert bad_dates_df.exceptAll(raw_df).isEmpty()
    assert store.latest() == store
