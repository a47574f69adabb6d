from collections import Counter

from jobsieve.plans.refresh import refresh
from jobsieve.queries import collection, collection_sql
from jobsieve.rules import CLEAN, FLAGS
from jobsieve.sources.files import HadoopPath
from jobsieve.sources.snapshots import Snapshot
from tests.support import TODAY, read_rows, run_sql


def test_report_reconciles_with_final_store(
    spark, new_store, odd_dir, dictionary, tmp_path
):
    input_paths = (
        f"{odd_dir}/{name}.parquet" for name in ("api_pages", "page_fetches")
    )
    result = refresh(new_store(), *input_paths, TODAY, str(tmp_path), dictionary)
    postings = result.rows.collect()
    report = Snapshot.latest(spark, str(tmp_path)).read("run_report").collect()

    runs = run_sql(collection_sql.LOG_INGEST_RUNS, odd_dir).to_pydict()
    flag_counts = Counter(row.data_quality_flag for row in postings)
    clean_rows = [row for row in postings if row.data_quality_flag == CLEAN]
    texts = {
        job["job_id"]: job["description_full"] or ""
        for job in read_rows(odd_dir, "jobs")
    }
    reset_ids = {
        job_id
        for job_id, text in texts.items()
        if "back to last search" in text.lower()
    }
    full_text_ids = [row.job_id for row in clean_rows if row.full_text_chars]
    urls = dict(result.store.postings().select("job_id", "url").collect())
    missing_text_ids = {
        row.job_id for row in clean_rows if urls[row.job_id] and not row.full_text_chars
    }
    attempted_ids = {
        attempt["job_id"] for attempt in read_rows(odd_dir, "page_fetches")
    }
    expected = {
        **{
            item: sum(runs[item])
            for item in ("total_found", "new_added", "duplicates", "errors")
        },
        **{flag: flag_counts[flag] for flag in FLAGS},
        "was_reset": len(reset_ids),
        "recovered": sum(
            job_id in reset_ids or not texts.get(job_id) for job_id in full_text_ids
        ),
        "failed": len(missing_text_ids & attempted_ids),
        "not_fetched": len(missing_text_ids - attempted_ids),
        "n_full": len(full_text_ids),
        "n_snippet": len(clean_rows) - len(full_text_ids),
        "n_tags": sum(len(row.skills) for row in clean_rows),
        "n_tagged": sum(bool(row.skills) for row in clean_rows),
    }
    assert {row.item: row.n for row in report} == expected
    assert expected["failed"] != expected["not_fetched"]
    # Expect one directory for the new postings and one for the single full-table rewrite.
    assert len(HadoopPath(spark, f"{result.store.snapshot.root}/jobs/*").matches()) == 2


def test_empty_run_reports_zero_for_all_metrics(spark, empty_dir):
    report = collection.refresh_run_report(spark, empty_dir).collect()
    stages = ("collect", "validate", "recover", "retag")
    assert Counter((row.stage, row.n) for row in report) == {
        (stage, 0): 4 for stage in stages
    }
