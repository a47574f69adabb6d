"""Compare each SQL-expressible query with its reference SQL on sample, edge-case and empty data.

Queries with no hand-computed expectations in other tests are also checked against a pure-Python
reference implementation.
"""

from functools import cache

import pytest

from jobsieve.queries import (
    audits,
    audits_sql,
    collection,
    collection_sql,
    curation,
    curation_sql,
    market,
    market_sql,
    streams,
    streams_sql,
)
from jobsieve.session import setting
from tests import plain_queries
from tests.plain_rules import Tables
from tests.support import assert_same_rows, collect_rows, run_sql

CASES = [
    pytest.param(getattr(query_module, name.lower()), statement, id=name.lower())
    for query_module, sql_module in (
        (collection, collection_sql),
        (curation, curation_sql),
        (market, market_sql),
        (audits, audits_sql),
        (streams, streams_sql),
    )
    for name, statement in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
]

load_reference_tables = cache(Tables)


def check_query(spark, query, statement, data_dir):
    result = query(spark, data_dir)
    expected = run_sql(statement, data_dir)
    assert result.columns == expected.column_names
    actual = collect_rows(result)
    assert_same_rows(actual, expected.to_pylist())
    if reference_query := getattr(plain_queries, query.__name__, None):
        columns = result.columns
        rows = reference_query(load_reference_tables(data_dir))
        assert_same_rows(actual, [dict(zip(columns, row, strict=True)) for row in rows])
    return expected


@pytest.mark.parametrize("query, statement", CASES)
def test_on_sample(spark, sample_dir, query, statement):
    assert check_query(spark, query, statement, sample_dir).num_rows > 0


@pytest.mark.parametrize("query, statement", CASES)
def test_on_edge_cases_without_broadcasts_in_non_utc_time_zone(
    spark, odd_dir, no_broadcast, query, statement
):
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Chatham"):
        check_query(spark, query, statement, odd_dir)


@pytest.mark.parametrize("query, statement", CASES)
def test_on_empty_tables(spark, empty_dir, query, statement):
    check_query(spark, query, statement, empty_dir)
