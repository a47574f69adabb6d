import gzip
import hashlib
import re
import zlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobsieve.llm import queries, queries_sql
from jobsieve.llm.warc import coalesce_spans, read_index, read_records, write_archives
from jobsieve.llm.warc_records import parse_record
from tests.llm.corpus import EDGE_CASE_CHARS, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, read_rows, collect_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_edge_case_pages() -> pa.Table:
    # Synthetic pages, including a body that mimics a WARC record and a URL that mimics a header.
    large_body = "é" * 500
    fake_record = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    bodies = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        fake_record,
        EDGE_CASE_CHARS,
        generate_prose(300_000, 1),
        *[large_body] * 40,
    ]
    rows = [(n, f"https://site.example/{n}", body) for n, body in enumerate(bodies)]
    rows += [rows[-1], rows[-2], (None, None, large_body), (None, "", "y" * 1000)]
    rows += [(-1, "https://site.example/a b\r\nWARC-Type: x", "z")]
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def reference_records(pages: list[dict]) -> list[dict]:
    ids_by_html = defaultdict(set)
    for page in pages:
        ids_by_html[page["html"]] |= {page["page_id"]} - {None}
    records = []
    for page in pages:
        payload = (page["html"] or "").encode()
        max_id = max(ids_by_html[page["html"]], default=None)
        is_revisit = len(payload) >= 1000 and page["page_id"] != max_id
        records.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha1(payload).hexdigest(),
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": max_id if is_revisit else None,
            }
        )
    return records


def assert_query_matches_reference(spark, data_dir):
    actual = collect_rows(queries.archived_pages(spark, str(data_dir)))
    assert_same_rows(actual, reference_records(read_rows(data_dir, "pages")))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = (
            connection.sql(queries_sql.ARCHIVED_PAGES).to_arrow_table().to_pylist()
        )
    assert_same_rows(actual, expected)


def test_query_matches_reference(spark, sample_dir):
    assert_query_matches_reference(spark, sample_dir)


@pytest.mark.parametrize("n_rows", [0, None])
def test_query_handles_empty_input_and_edge_cases_without_broadcast(
    spark, tmp_path, no_broadcast, n_rows
):
    pq.write_table(make_edge_case_pages()[:n_rows], tmp_path / "pages.parquet")
    assert_query_matches_reference(spark, tmp_path)


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    write_archives(
        with_conflicting_columns(spark.createDataFrame(make_edge_case_pages())),
        str(archive_dir),
    )
    return archive_dir


def test_archives_are_valid_warc_files(archives):
    records = []
    for path in (archives / "files").iterdir():
        rest = gzip.decompress(path.read_bytes())
        while rest:
            header_block, rest = rest.split(b"\r\n\r\n", 1)
            headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header_block.decode()))
            size = int(headers["Content-Length"])
            assert (
                header_block.startswith(b"WARC/1.1\r\n")
                and rest[size : size + 4] == b"\r\n\r\n"
            )
            assert re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"]
            )
            records.append(headers)
            rest = rest[size + 4 :]
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (len(records), len(revisits)) == (len(make_edge_case_pages()), 41)
    assert all(record["WARC-Refers-To"] in response_ids for record in revisits)
    assert all(int(record["Content-Length"]) < 100 for record in revisits)


def test_reads_selected_records_via_index(spark, archives):
    expected = {
        row["page_id"]: row
        for row in make_edge_case_pages().to_pylist()
        if row["page_id"] in (0, 4, 6)
    }
    index_df = read_index(spark, str(archives))
    selected_df = index_df.filter(
        index_df.url.isin([row["url"] for row in expected.values()])
    )
    records = collect_rows(read_records(selected_df, max_gap_bytes=0))
    assert sorted(record["page_id"] for record in records) == sorted(expected)
    for record in records:
        payload = (expected[record["page_id"]]["html"] or "").encode()
        assert record["payload"] == payload
        assert record["payload_digest"] == hashlib.sha1(payload).hexdigest()


def test_corrupt_record_raises(spark, archives):
    entry = read_index(spark, str(archives)).filter("page_id = 6").first()
    content = (archives / "files" / entry.file.rpartition("/")[2]).read_bytes()
    gzip_member = bytearray(content[entry.offset : entry.offset + entry.length])
    assert parse_record(gzip_member)["page_id"] == 6
    gzip_member[len(gzip_member) // 2] ^= 1
    with pytest.raises(zlib.error):
        parse_record(gzip_member)


def test_coalesces_nearby_spans_up_to_max_read_size():
    spans = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 200), (200, 210), (200, 210)]
    groups = list(coalesce_spans(iter(spans), max_gap=5, max_read=100))
    assert groups == [spans[:3], spans[3:4], spans[4:5], spans[5:]]
