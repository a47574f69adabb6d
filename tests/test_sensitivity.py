"""Brute-force checks of finding sensitivity to rule changes and leave-one-company-out samples."""

import math
import shutil
import statistics
from collections import Counter

import pytest

from jobsieve.cli import main
from jobsieve.queries import common_sql, market
from jobsieve.rules import DOMAINS, ENTRY_LEVEL_WORDS
from jobsieve.sources.snapshots import Snapshot
from tests.support import assert_same_rows, make_posting, run_sql, write_table


def reference_cohort(
    data_dir: str, flag_expr: str = "data_quality_flag", keywords=ENTRY_LEVEL_WORDS
):
    query = f"""
        SELECT title, company, title_normalized AS role,
            (SELECT list(DISTINCT skill) FROM job_skills WHERE job_id = judged.job_id) AS skills
        FROM {common_sql.signals("jobs")} AS judged
        WHERE {flag_expr} = 'clean' AND title_normalized <> 'Not Analyst Role'"""
    rows = run_sql(query, data_dir).to_pylist()
    for row in rows:
        is_entry = any(keyword in row["title"].lower() for keyword in keywords)
        row.update(
            skills=row["skills"] or [], group="entry_level" if is_entry else "rest"
        )
    return rows


def reference_subjects(rows: list[dict], domains=()) -> list[tuple[int, str]]:
    skill_counts = Counter(skill for row in rows for skill in row["skills"])
    role_counts = Counter(row["role"] for row in rows)
    has_entry = any(row["group"] == "entry_level" and row["skills"] for row in rows)
    subjects = (
        ["entry_level", "rest"] if has_entry else [],
        sorted(skill_counts, key=lambda skill: (-skill_counts[skill], skill))[:15],
        role_counts,
        ["top_ten_companies"] if rows else [],
        [role for role in role_counts if role_counts[role] >= 20],
        [domain for domain in domains if domain in skill_counts],
    )
    return [
        (finding, subject)
        for finding, names in enumerate(subjects, 1)
        for subject in names
    ]


def reference_finding_value(rows: list[dict], finding: int, subject: str) -> float:
    if finding in (1, 5):
        field = "group" if finding == 1 else "role"
        counts = [
            len(row["skills"])
            for row in rows
            if row[field] == subject and row["skills"]
        ]
        return statistics.fmean(counts or [0])
    if finding == 4:
        count = sum(
            n for _, n in Counter(row["company"] for row in rows).most_common(10)
        )
    else:
        count = sum(
            subject in ([row["role"]] if finding == 3 else row["skills"])
            for row in rows
        )
    return 100 * count / max(len(rows), 1)


def check_robustness(spark, data_dir: str) -> None:
    rows = reference_cohort(data_dir)
    companies = {row["company"] for row in rows}
    jackknife_samples = [
        [row for row in rows if row["company"] != company] for company in companies
    ]
    actual = market.findings_robustness(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(reference_subjects(rows))
    for finding, subject, *metrics in actual:
        values = [
            reference_finding_value(sample, finding, subject)
            for sample in jackknife_samples
        ]
        std_error = math.sqrt((len(values) - 1) * statistics.pvariance(values))
        spread = (
            (min(values), max(values), std_error)
            if len(values) > 1
            else (None, None, None)
        )
        expected = [
            reference_finding_value(rows, finding, subject),
            len(values),
            *spread,
        ]
        assert metrics == pytest.approx(expected, abs=1e-9), (finding, subject)


def test_robustness(spark, data_dir):
    check_robustness(spark, data_dir)


@pytest.mark.parametrize("n_companies", [1, 11])
def test_robustness_with_few_companies(
    spark, no_broadcast, empty_dir, tmp_path, n_companies
):
    shutil.copytree(empty_dir, tmp_path, dirs_exist_ok=True)
    names = [None, *(f"Firm {i}" for i in range(1, n_companies))]
    jobs = [
        make_posting(n, title="Junior Analyst", company=names[n % n_companies])
        for n in range(25)
    ]
    write_table(tmp_path / "jobs.parquet", "jobs", jobs)
    tags = [{"id": 1, "job_id": jobs[0]["job_id"], "skill": "SQL"}]
    write_table(tmp_path / "job_skills.parquet", "job_skills", tags)
    check_robustness(spark, str(tmp_path))


def test_rule_comparison_matches_reference(spark, data_dir):
    def compute_findings(rows: list[dict], domains) -> dict:
        return {
            key: reference_finding_value(rows, *key)
            for key in reference_subjects(rows, domains)
        }

    keywords = (
        "trainee",
        "junior",
        "jr.",
        "fresher",
        "graduate",
        "entry level",
        "entry-level",
    )
    strict_cohort = reference_cohort(
        data_dir, common_sql.flag(min_repeats="4", stale_days="30"), keywords
    )
    custom = compute_findings(
        strict_cohort, ("BFSI Domain", "Finance Domain", "MIS Reporting")
    )
    default = compute_findings(reference_cohort(data_dir, common_sql.flag()), DOMAINS)
    expected = [
        dict(
            finding=key[0],
            subject=key[1],
            value_default=default.get(key),
            value_own=custom.get(key),
        )
        for key in default | custom
    ]
    assert_same_rows(market.compare_rule_sets(spark, data_dir), expected)


def test_identical_rules_give_equal_values_and_leave_store_unchanged(
    spark, new_store, tmp_path
):
    store = new_store()
    rules = tmp_path / "rules.toml"
    output = str(tmp_path / "output")
    rules.write_text("[quality]\nstale_days = 60")
    main(
        [
            "compare",
            store.snapshot.root,
            output,
            "--as-of",
            "2024-03-01",
            "--config",
            str(rules),
        ]
    )
    snapshot = Snapshot.latest(spark, output)
    rows = snapshot.read("rule_comparison").collect()
    assert rows and all(row.value_default == row.value_own for row in rows)
    assert "rule_change_impact" in snapshot.tables
    assert store.latest() == store
