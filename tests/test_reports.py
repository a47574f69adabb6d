"""Test reports on a small, hand-verifiable dataset that distinguishes their denominators."""

import pytest
from pytest import approx

from jobsieve.operators import (
    employers,
    entry_level,
    health,
    roles,
    skill_bundles,
    skill_demand,
)
from jobsieve.operators.cohort import select_cohort, build_market
from tests.support import make_posting, table

EXCEL, BFSI = "Advanced Excel", "BFSI Domain"

POSTINGS = [
    (
        "Junior Data Analyst",
        "Data Analyst",
        "A",
        "clean",
        ["SQL", "Power BI", EXCEL, "Python", BFSI],
    ),
    ("Data Analyst", "Data Analyst", "A", "clean", ["SQL", "Python", "SQL"]),
    ("Business Analyst", "Business Analyst", "A", "clean", ["SQL", EXCEL, BFSI]),
    ("Associate Business Analyst", "Business Analyst", "B", "clean", []),
    ("Ops Trainee", "Operations Analyst", "B", "clean", [EXCEL]),
    ("Business Analyst", "Business Analyst", "B", "clean", ["SQL"]),
    ("Data Engineer", "Not Analyst Role", "C", "clean", ["SQL", "Spark"]),
    ("Data Analyst", "Data Analyst", "Acme Staffing", "likely_spam", ["SQL"]),
]


@pytest.fixture(scope="module")
def market(spark):
    jobs, tags = [], []
    for number, (title, role, company, flag, skills) in enumerate(POSTINGS):
        overrides = {
            "title_normalized": role,
            "company": company,
            "data_quality_flag": flag,
        }
        jobs.append(make_posting(number, title=title, **overrides))
        tags += [{"job_id": jobs[-1]["job_id"], "skill": skill} for skill in skills]
    return build_market(table(spark, "jobs", jobs), table(spark, "job_skills", tags))


def collect_sorted_tuples(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_skill_shares_include_untagged_postings_and_break_ties_by_name(market):
    assert collect_sorted_tuples(
        skill_demand.top_skills(market, 3), "rank", "skill", "pct"
    ) == [
        (1, "SQL", approx(400 / 6)),
        (2, EXCEL, 50),
        (3, BFSI, approx(200 / 6)),
    ]


def test_averages_exclude_untagged_postings(market):
    assert collect_sorted_tuples(
        health.tag_coverage(market), "n_tagged", "n_untagged", "avg_skills"
    ) == [(5, 1, 2.4)]
    assert collect_sorted_tuples(entry_level.skill_bar(market), "*") == [
        (6, 3, 50, 3, 2, 1, 50)
    ]


def test_excludes_companies_with_too_few_tagged_postings(market):
    assert collect_sorted_tuples(
        employers.company_skill_bar(market), "company", "avg_skills"
    ) == [("A", 10 / 3)]


def test_skill_pairs_and_combinations(market):
    assert [
        n for (n,) in collect_sorted_tuples(skill_demand.skill_pairs(market), "n")
    ] == [1] * 6 + [2] * 4
    combination = skill_demand.skill_combination(market, named=["Spark", "SQL"])
    assert collect_sorted_tuples(combination, "basis", "skills", "n") == [
        ("named", ["SQL", "Spark"], 0),
        ("top", [EXCEL, BFSI, "SQL"], 2),
    ]


def test_finds_frequent_bundles_of_every_size(market):
    bundles = skill_bundles.frequent_bundles(market, min_postings=1)
    assert collect_sorted_tuples(bundles.groupBy("n_skills").count(), "*") == [
        (2, 10),
        (3, 10),
        (4, 5),
        (5, 1),
    ]


def test_learning_path_stops_when_no_skills_remain(market):
    path = collect_sorted_tuples(
        skill_bundles.learning_path(market), "step", "skill", "n_covered"
    )
    assert path == [
        (1, "SQL", 1),
        (2, EXCEL, 2),
        (3, BFSI, 3),
        (4, "Python", 4),
        (5, "Power BI", 5),
    ]


def test_role_profiles_and_skill_rates(market):
    assert collect_sorted_tuples(roles.role_profile(market, min_postings=2), "*") == [
        ("Business Analyst", 3, 2, "SQL"),
        ("Data Analyst", 2, 3.5, "Python"),
    ]
    assert collect_sorted_tuples(roles.skill_rate_by_role(market), "n", "n_with") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]


@pytest.mark.parametrize("k, label", [(3, "Broad-based"), (4, "Highly concentrated")])
def test_concentration_of_exactly_thirty_percent_is_broad_based(spark, k, label):
    ten_companies = select_cohort(
        table(spark, "jobs", [make_posting(number) for number in range(10)])
    )
    assert employers.company_concentration(ten_companies, k).first().label == label
