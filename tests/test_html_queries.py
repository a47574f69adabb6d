"""Compare HTML queries against reference SQL run on the reference parser's output."""

from functools import cache

import duckdb
import pyarrow as pa
import pytest

from jobsieve.operators.listing_cards import CARD_FIELDS
from jobsieve.queries import collection, curation, parsed_pages_sql, streams
from jobsieve.sources.schemas import INPUT_SCHEMAS
from tests import plain
from tests.support import assert_same_rows

QUERIES = [
    collection.extract_listing_cards,
    collection.parse_card_ranges,
    collection.classify_listing_cards,
    collection.collect_listing_postings,
    curation.extract_visible_text,
    curation.gate_fetched_text,
    curation.recover_full_descriptions,
    curation.fetch_outcomes,
    curation.fetch_success_by_host,
    streams.ingest_listing_stream,
    streams.stream_full_text_merge,
    collection.refresh_store_end_to_end,
]


@cache
def parsed_pages(data_dir: str) -> dict[str, pa.Table]:
    def parse(table, column, parser, data_type):
        statement = f"SELECT DISTINCT html FROM '{data_dir}/{table}.parquet'"
        rows = [
            {"html": html, column: parser(html)}
            for (html,) in duckdb.sql(statement).fetchall()
        ]
        return pa.Table.from_pylist(
            rows, pa.schema({"html": pa.string(), column: data_type})
        )

    card_type = pa.struct({field.name: pa.string() for field in CARD_FIELDS})
    return {
        "parsed_listings": parse(
            "listing_pages", "found", plain.cards, pa.list_(card_type)
        ),
        "parsed_downloads": parse(
            "page_fetches", "seen", plain.visible_text, pa.string()
        ),
    }


def expected_rows(query, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        for name, table in parsed_pages(data_dir).items():
            connection.register(name, table)
        connection.execute(parsed_pages_sql.SHARED_STEPS)
        statement = getattr(parsed_pages_sql, query.__name__.upper())
        return connection.sql(statement).to_arrow_table().to_pylist()


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), expected_rows(query, data_dir))


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_without_broadcasts(spark, odd_dir, no_broadcast, query):
    assert_same_rows(query(spark, odd_dir), expected_rows(query, odd_dir))
