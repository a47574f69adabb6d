"""Verify that sketch estimates stay within their error bounds of the exact values."""

from math import ceil, floor

from jobsieve.operators import pay, sketches
from jobsieve.queries import market, market_sql
from tests.support import collect_rows, run_sql


def index_by_key(rows: list[dict], *key_columns: str) -> dict:
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_frequent(actual: list[dict], counts: dict[str, int]) -> None:
    total = sum(counts.values())
    estimates = {row["title_key"]: row["approx_n"] for row in actual}
    assert len(estimates) == len(actual) and all(
        row["n_total"] == total for row in actual
    )
    assert {
        title for title, n in counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for title, estimate in estimates.items():
        assert counts[title] >= 0.001 * total >= abs(estimate - counts[title])


def test_employers_per_skill(spark, data_dir):
    exact = run_sql(market_sql.EXACT_EMPLOYERS_PER_SKILL, data_dir).to_pylist()
    actual = index_by_key(
        collect_rows(market.approx_employers_per_skill(spark, data_dir)),
        "role",
        "skill",
    )
    assert len(actual) == len(exact)
    for row in exact:
        estimate = actual[row["role"], row["skill"]]
        assert estimate["n_postings"] == row["n_postings"]
        assert (
            abs(estimate["approx_companies"] - row["n_companies"])
            <= 0.05 * row["n_companies"]
        )


def test_salary_quantiles(spark, data_dir):
    exact = run_sql(market_sql.SORTED_SALARIES, data_dir).to_pylist()
    actual = index_by_key(
        collect_rows(market.approx_salary_quantiles(spark, data_dir)),
        "role",
        "is_entry",
    )
    assert len(actual) == len(exact)
    for row in exact:
        quantiles = actual[row["role"], row["is_entry"]]
        n = len(row["salaries"])
        assert quantiles["n"] == n
        for pct in (25, 50, 75, 90):
            min_rank = max(1, floor((pct - 1) * n / 100))
            max_rank = ceil((pct + 1) * n / 100)
            assert quantiles[f"p{pct}"] in row["salaries"][min_rank - 1 : max_rank]


def test_frequent_titles(spark, data_dir):
    exact = run_sql(market_sql.EXACT_TITLE_COUNTS, data_dir).to_pylist()
    actual = collect_rows(market.approx_frequent_titles(spark, data_dir))
    assert_frequent(actual, {row["title_key"]: row["n"] for row in exact})


def test_error_bounds_hold_when_sketches_exceed_exact_mode(spark):
    df = spark.range(300_000, numPartitions=70).selectExpr(
        "'Role' AS role",
        "false AS is_entry",
        "array('SQL') AS skills",
        "string(id % 200000) AS company",
        "(id * 7919 % 300000 + 1) / 3000 AS salary_min",
        "if(id % 2 = 0, concat('t', floor(sqrt(id * 7919 % 40009))), string(id)) AS title",
    )
    for estimate in sketches.employers_per_skill(df).collect():
        assert abs(estimate.approx_companies - 200_000) <= 10_000
    quantiles = pay.salary_bands(df).first()
    assert all(abs(quantiles[f"p{pct}"] - pct) <= 1 for pct in (25, 50, 75, 90))
    assert_frequent(
        collect_rows(sketches.frequent_titles(df)),
        dict(df.groupBy("title").count().collect()),
    )
