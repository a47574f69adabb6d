import json
import re
from collections import Counter
from datetime import date

import pytest

from jobsieve.cli import main
from jobsieve.operators import search_results
from jobsieve.plans import collect
from jobsieve.plans.setup import setup_store
from jobsieve.queries import collection, collection_sql
from jobsieve.session import setting
from jobsieve.sources.landed import read_table
from jobsieve.sources.schemas import REJECTS
from tests.support import (
    assert_same_rows,
    contents,
    get_exchange_columns,
    read_rows,
    recorded_work,
    collect_rows,
    run_sql,
    stop_at_commit,
    table,
    write_table,
)


def page(number: int, *results, **overrides) -> dict:
    run = {
        "run_id": 1,
        "run_date": date(2024, 2, 20),
        "keyword_seq": 1,
        "keyword": "analyst",
    }
    return (
        run
        | {"page": number, "status": 200, "body": json.dumps({"results": results})}
        | overrides
    )


def reference_results(pages: list[dict]) -> list[dict]:
    rows, ended_searches = [], set()
    pages_by_key = {
        (record["run_id"], record["keyword_seq"], record["page"]): record
        for record in pages
    }
    for key, record in sorted(pages_by_key.items()):
        try:
            results = json.loads(record["body"])["results"]
        except (TypeError, ValueError, KeyError):
            results = None
        if record["status"] != 200 or not isinstance(results, list) or not results:
            ended_searches.add(key[:2])
        for pos, result in enumerate([] if key[:2] in ended_searches else results):
            row = {
                name: record[name]
                for name in ("run_id", "keyword_seq", "page", "keyword")
            }
            for name in ("title", "redirect_url"):
                value = result.get(name) if isinstance(result, dict) else None
                row[name] = value if isinstance(value, str) else None
            rows.append(
                row | {"pos": pos, "result": canonicalize_json(json.dumps(result))}
            )
    return rows


def canonicalize_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def test_spark_and_sql_results_match_stdlib_json_parser(spark, data_dir):
    sql_rows = run_sql(collection_sql.UNPACKED_PAGES, data_dir).to_pylist()
    for rows in (
        collect_rows(collection.read_search_results(spark, data_dir)),
        sql_rows,
    ):
        actual = [row | {"result": canonicalize_json(row["result"])} for row in rows]
        assert_same_rows(actual, reference_results(read_rows(data_dir, "api_pages")))


def test_pagination_stops_at_empty_page_but_not_at_gap_or_duplicate_json_key(spark):
    duplicate_key_page = page(1, body='{"results": [{"title": "old", "title": "A"}]}')
    pages = [
        duplicate_key_page,
        page(3, {"title": "B"}),
        page(4),
        page(5, {"title": "C"}),
    ]
    results_df = search_results.read_search_results(table(spark, "api_pages", pages))
    assert sorted(
        row.title for row in search_results.describe_results(results_df).collect()
    ) == ["A", "B"]


def test_skips_malformed_json_bodies(spark):
    # Each malformed body deliberately wraps a valid JSON payload.
    valid_body = '{"results":[{"title":"a"}]}'
    malformed = [
        '%s, "x": 1',
        "%s}]]] junk",
        '1,"text":%s',
        "%s]",
        '%s,""]',
        "%s,",
        "[%s",
        "%s 1",
    ]
    bodies = [template % valid_body for template in ("%s", " %s\n", *malformed)]
    pages = [page(1, body=body, keyword_seq=i) for i, body in enumerate(bodies)]
    results_df = search_results.read_search_results(table(spark, "api_pages", pages))
    assert sorted(row.keyword_seq for row in results_df.collect()) == [0, 1]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_batch_cost_does_not_scale_with_store_size(
    spark, new_store, dictionary, tmp_path
):
    def make_batch(*run_ids):
        pages = [
            page(1, {"title": f"T{n}", "description": "SQL"}, run_id=n) for n in run_ids
        ]
        write_table(tmp_path / str(run_ids) / "api_pages.parquet", "api_pages", pages)
        return read_table(spark, str(tmp_path / str(run_ids)), "api_pages")

    store = collect.collect_api_pages(new_store(), make_batch(1), dictionary).store
    with recorded_work(spark) as (job_ids, plans):
        store = collect.collect_api_pages(store, make_batch(2), dictionary).store
    assert len(job_ids) <= 25
    read_schema_pattern = (
        r"Location: .*/(?:jobs|job_skills)\b.*\n(?:.+\n)*?ReadSchema: (.*)"
    )
    assert set(re.findall(read_schema_pattern, "".join(plans))) == {
        "struct<job_id:string>"
    }
    assert "GreaterThanOrEqual(run_id,2), LessThanOrEqual(run_id,2)" in "".join(plans)
    assert (
        sum(
            "/date_scraped=2024-02-20/" in path
            for path in store.postings().inputFiles()
        )
        == 2
    )

    with recorded_work(spark) as (_, plans):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            added_df = collect.collect_api_pages(
                store, make_batch(1, 2, 3), dictionary
            ).rows
    assert [row.title for row in added_df.collect()] == ["T3"]
    assert "title" in get_exchange_columns(
        plans
    ) and "body" not in get_exchange_columns(plans)


@pytest.mark.parametrize(
    "job, landing",
    [(collect.collect_api, "api_pages"), (collect.collect_board, "listing_pages")],
)
def test_collection_is_complete_atomic_and_idempotent(
    spark, odd_dir, new_store, dictionary, job, landing
):
    initial_store = new_store()
    path = f"{odd_dir}/{landing}.parquet"
    with stop_at_commit():
        job(initial_store, path, dictionary)
    assert initial_store.latest() == initial_store

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = job(initial_store, path, dictionary)
    store = result.store
    added = collect_rows(
        result.rows.orderBy("run_date", "run_id", "keyword_seq", "page", "pos")
    )
    before = contents(initial_store)
    after = contents(store)
    assert all(set(before[name]) < set(after[name]) for name in before)

    max_id = max(row["id"] for row in read_rows(odd_dir, "jobs"))
    assigned_ids = (
        store.postings().filter(f"id > {max_id}").select("id", "job_id").collect()
    )
    assert sorted(map(tuple, assigned_ids)) == list(
        enumerate((r["job_id"] for r in added), max_id + 1)
    )
    new_tags_df = store.tags().exceptAll(initial_store.tags()).drop("id")
    assert_same_rows(
        new_tags_df,
        [{"job_id": r["job_id"], "skill": s} for r in added for s in r["skills"]],
    )
    for df in (store.tags(), store.runs()):
        assert df.select("id").dropna().distinct().count() == df.count()

    run_log = store.runs().filter("run_id IS NOT NULL").collect()
    added_per_run = Counter(row["run_id"] for row in added)
    run_ids = sorted({row["run_id"] for row in read_rows(odd_dir, landing)})
    assert sorted((run.run_id, run.new_added) for run in run_log) == [
        (n, added_per_run[n]) for n in run_ids
    ]
    assert all(
        run.total_found == run.new_added + run.duplicates + run.errors
        for run in run_log
    )

    rerun = job(store, path, dictionary)
    assert rerun.rows.isEmpty() and rerun.store.latest() == store


def test_late_arriving_pages_update_existing_run_log_row(spark, tmp_path, dictionary):
    a, b, c = ({"title": title} for title in "ABC")
    first_batch = [
        page(1, a, a, {"title": "No link", "redirect_url": None}, {"title": ""}),
        page(3),
    ]
    late_batch = [
        first_batch[0],
        page(2, a, b),
        page(2, a, b),
        page(4, c),
        page(1, b, run_id=2),
    ]
    store = setup_store(spark, str(tmp_path))
    for pages in (first_batch * 2, late_batch):
        store = collect.collect_api_pages(
            store, table(spark, "api_pages", pages), dictionary
        ).store

    assert sorted((row.id, row.title) for row in store.postings().collect()) == [
        (1, "A"),
        (2, "B"),
    ]
    runs_df = store.runs().select(
        "run_id", "total_found", "new_added", "duplicates", "errors"
    )
    assert sorted(map(tuple, runs_df.collect())) == [(1, 5, 2, 2, 1), (2, 1, 0, 1, 0)]
    rejects_df = store.table(REJECTS).select("page", "pos", "reject_reason", "rejected")
    assert list(map(tuple, rejects_df.collect())) == [(1, 3, "title", '{"title":""}')]


def test_retry_resumes_pagination_once_failed_page_succeeds(
    spark, tmp_path, dictionary
):
    a, b, c, d = ({"title": title} for title in "ABCD")
    permanent_failure = page(1, run_id=2, status=500)
    first_batch = [
        page(1, a, {"title": ""}),
        page(2, b, status=503),
        page(3, c, a),
        permanent_failure,
    ]
    retry_batch = [first_batch[0], page(2, b), first_batch[2], page(2, d, run_id=2)]
    store = setup_store(spark, str(tmp_path / "store"))
    collect.collect_api_pages(store, table(spark, "api_pages", first_batch), dictionary)

    retry_path = write_table(tmp_path / "again.parquet", "api_pages", retry_batch)
    with stop_at_commit(after=True):
        main(["collect-api", store.snapshot.root, retry_path, "--retry"])
    main(["collect-api", store.snapshot.root, retry_path, "--retry"])
    store = store.latest()
    assert sorted(store.postings().select("id", "title").collect()) == list(
        enumerate("ABC", 1)
    )
    runs_df = store.runs().select("run_id", "total_found", "new_added", "duplicates")
    assert sorted(runs_df.collect()) == [(1, 4, 3, 1), (2, 0, 0, 0)]
    assert store.table(REJECTS).count() == 1


def test_only_board_postings_are_tagged_from_title(spark, tmp_path, dictionary):
    store = setup_store(spark, str(tmp_path))
    api_df = table(spark, "api_pages", [page(1, {"title": "SQL Analyst"})])
    board_df = table(
        spark, "listing_pages", [page(1, html="<div data-job-id><a title>SQL Lead</a>")]
    )
    api_result = collect.collect_api_pages(store, api_df, dictionary)
    board_result = collect.collect_listing_pages(api_result.store, board_df, dictionary)
    assert (api_result.rows.first().skills, board_result.rows.first().skills) == (
        [],
        ["SQL"],
    )
    assert sorted(run.source for run in board_result.store.runs().collect()) == [
        "api",
        "board",
    ]


def test_feed_append_is_idempotent(spark, odd_dir, new_store, dictionary):
    initial_store = new_store()
    feed_df = read_table(spark, odd_dir, "api_results")
    result = collect.collect_feed(initial_store, feed_df, dictionary)
    appended_df = result.store.postings().exceptAll(initial_store.postings())
    assert_same_rows(
        appended_df.select("job_id"),
        result.rows.filter("outcome = 'new'").select("job_id"),
    )
    rerun = collect.collect_feed(result.store, feed_df, dictionary)
    assert (
        rerun.rows.filter("outcome = 'new'").isEmpty() and rerun.store == result.store
    )


def test_run_logging_is_idempotent_and_matches_collection(
    spark, odd_dir, new_store, dictionary
):
    pages_df = read_table(spark, odd_dir, "api_pages")
    logged_store = collect.log_api_runs(new_store(), pages_df).store
    assert_same_rows(
        collect.log_api_runs(logged_store, pages_df).store.runs(), logged_store.runs()
    )
    collected_store = collect.collect_api_pages(
        logged_store.latest(), pages_df, dictionary
    ).store
    assert_same_rows(collected_store.runs(), logged_store.runs())
