from collections import Counter, defaultdict

from jobsieve.plans import curate
from jobsieve.plans.setup import adopt_tables
from jobsieve.queries import audits_sql, curation
from jobsieve.sources.schemas import POSTINGS
from tests.support import (
    assert_same_rows,
    make_posting,
    read_rows,
    run_sql,
    write_table,
)


def test_backfill_matches_reference_implementation(spark, data_dir):
    employers = run_sql(audits_sql.RESOLVE_EMPLOYERS, data_dir).to_pylist()
    employer_by_company = {row["company"]: row["employer"] for row in employers}
    jobs = read_rows(data_dir, POSTINGS)
    expected = [
        {"job_id": job["job_id"], "employer": employer_by_company.get(job["company"])}
        for job in jobs
    ]
    for field, origin_field in (
        ("sector", "sector_origin"),
        ("company_size", "size_origin"),
    ):
        counts_by_employer = defaultdict(Counter)
        for job, row in zip(jobs, expected):
            if job[field] and row["employer"]:
                counts_by_employer[row["employer"]][job[field]] += 1
        for job, row in zip(jobs, expected):
            counts = counts_by_employer[row["employer"]]
            most_common = max(sorted(counts), key=counts.get, default=None)
            row[field] = job[field] or most_common
            row[origin_field] = (
                "stored" if job[field] else "employer" if most_common else "none"
            )
            row["has_conflict"] = row.get("has_conflict") or len(counts) > 1
    assert_same_rows(curation.backfill_employer_profiles(spark, data_dir), expected)


def test_backfill_reports_conflicts_and_is_idempotent(spark, no_broadcast, tmp_path):
    jobs = [
        make_posting(1, company="Acme", sector="retail", date_posted="last week"),
        make_posting(2, company="Acme", sector="Retail", company_size="Large"),
        make_posting(3, company="ACME Ltd", sector=""),
        make_posting(4, company=None, sector="Banking"),
        make_posting(5, company=None),
    ]
    paths = {POSTINGS: write_table(tmp_path / "jobs.parquet", POSTINGS, jobs)}
    initial_store = adopt_tables(spark, str(tmp_path / "store"), paths)
    result = curate.backfill_profiles(initial_store)
    assert sorted(map(tuple, result.reports["profile_conflicts"].collect())) == [
        ("Acme", "company_size", "Large", 1),
        ("Acme", "sector", "Retail", 1),
        ("Acme", "sector", "retail", 1),
    ]
    stored_df = result.store.as_stored(POSTINGS)
    profile_cols = ("sector", "company_size")
    sectors = [row.sector for row in stored_df.orderBy("id").collect()]
    assert sectors == ["retail", "Retail", "Retail", "Banking", None]
    assert_same_rows(
        stored_df.drop(*profile_cols),
        initial_store.as_stored(POSTINGS).drop(*profile_cols),
    )
    assert_same_rows(
        curate.backfill_profiles(result.store).store.as_stored(POSTINGS), stored_df
    )
