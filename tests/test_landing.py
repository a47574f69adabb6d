"""Compare the search audit and version history against pure-Python reference implementations."""

import json
import random
from datetime import UTC, datetime, timedelta
from hashlib import md5
from itertools import groupby
from operator import itemgetter

from jobsieve.cli import main
from jobsieve.operators.versions import TRACKED
from jobsieve.plans.landing import RERUNS, SEARCHES, VERSIONS, update_history
from jobsieve.queries import collection
from jobsieve.queries.common_sql import FEED
from jobsieve.session import setting
from jobsieve.sources.snapshots import Snapshot
from tests.support import assert_same_rows, read_rows, run_sql, table, write_table


def reference_page_result(page: dict) -> tuple[int, str | None]:
    if page["status"] != 200:
        return 0, {None: "no_answer", 401: "unauthorized"}.get(
            page["status"], "http_error"
        )
    try:
        results = json.loads(page["body"], parse_constant=int)["results"]
    except (KeyError, TypeError, ValueError):
        return 0, "bad_body"
    if results in (None, []):
        return 0, "exhausted"
    return (len(results), None) if isinstance(results, list) else (0, "bad_body")


def reference_audit(rows: list[dict]) -> list[dict]:
    search_key = itemgetter("run_id", "keyword_seq")
    audit = []
    for (run_id, keyword_seq), search_rows in groupby(
        sorted(rows, key=search_key), search_key
    ):
        pages = {row["page"]: row for row in search_rows}
        outcomes = {
            number: reference_page_result(page) for number, page in pages.items()
        }
        stop_page = min(
            (number for number in pages if outcomes[number][1]), default=None
        )
        default_status = "page_limit" if max(pages) >= 4 else "open"
        end_status = default_status if stop_page is None else outcomes[stop_page][1]
        n_read = sum(
            n
            for number, (n, _) in outcomes.items()
            if stop_page is None or number < stop_page
        )
        n_missing = len(set(range(1, max(pages) + 1)) - pages.keys())
        audit.append(
            {
                "run_id": run_id,
                "keyword_seq": keyword_seq,
                "keyword": pages[min(pages)]["keyword"],
                "n_pages": len(pages),
                "n_missing": n_missing,
                "stop_page": stop_page,
                "ending": end_status,
                "n_read": n_read,
                "n_unread": sum(n for n, _ in outcomes.values()) - n_read,
                "needs_rerun": n_missing > 0
                or end_status not in (default_status, "exhausted"),
            }
        )
    return audit


def reference_versions(observations: list[dict]) -> list[dict]:
    histories = {}
    for row in sorted(observations, key=itemgetter("seen_at", "result_id")):
        history = histories.setdefault(row["job_id"], [])
        changed = [
            key
            for key in TRACKED
            if history and repr(history[-1][key]) != repr(row[key])
        ]
        if changed:
            history[-1]["valid_to"] = row["seen_at"]
        if changed or not history:
            validity = {
                "valid_from": row["seen_at"],
                "valid_to": None,
                "n_sightings": 0,
            }
            values = {key: row[key] for key in ("job_id", *TRACKED)}
            history.append(
                values | validity | {"version": len(history) + 1, "changed": changed}
            )
        history[-1]["n_sightings"] += 1
    return [version for history in histories.values() for version in history]


def test_search_audit(spark, data_dir):
    expected = reference_audit(read_rows(data_dir, "api_pages"))
    assert_same_rows(collection.audit_landed_searches(spark, data_dir), expected)


def test_audit_reports_stop_reasons_and_searches_to_rerun(spark, tmp_path):
    # Synthetic API responses, most of them intentionally invalid.
    valid_body = '{"results": [null, {}]}'
    bodies = (
        valid_body,
        '{"results": null}',
        '{"results": []}',
        '{"results": "[]"}',
        "{}",
        "null",
        None,
    )
    responses = [(200, body) for body in (*bodies, f"{valid_body}]")]
    responses += [(None, None), (401, ""), (500, valid_body)]
    pages = [
        {"run_id": 1, "keyword_seq": seq, "keyword": "sql", "page": page}
        | dict(zip(("status", "body"), response if page == 2 else (200, valid_body)))
        for seq, response in enumerate(responses)
        for page in (1, 2, 2, 3)
    ]
    input_path = write_table(tmp_path / "pages.parquet", "api_pages", pages)
    main(["audit-searches", input_path, str(tmp_path / "output")])
    snapshot = Snapshot.latest(spark, str(tmp_path / "output"))
    expected = reference_audit(pages)
    assert_same_rows(snapshot.read(SEARCHES), expected)
    assert {row.keyword_seq for row in snapshot.read(RERUNS).collect()} == set(
        range(3, 11)
    )


def test_version_history(spark, data_dir):
    observations = run_sql(f"WITH {FEED} SELECT * FROM sightings", data_dir).to_pylist()
    assert_same_rows(
        collection.posting_version_history(spark, data_dir),
        reference_versions(observations),
    )


def test_history_handles_late_and_duplicate_batches_for_hot_key(
    spark, no_broadcast, tmp_path
):
    rng = random.Random(0)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        {
            "result_id": number,
            "seen_at": start + timedelta(hours=rng.randrange(20)),
            "title": "Analyst",
            "redirect_url": f"https://jobs.example/{number if number % 5 == 0 else 0}",
            "description": rng.choice(["SQL"] * 8 + ["sql", "", None]),
            "salary_min": rng.choice([float("nan")] * 8 + [1.0, None]),
            "salary_max": None,
        }
        for number in range(300)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        for batch in (rows[120:], rows[:150] * 2, rows):
            merged = update_history(table(spark, "api_results", batch), str(tmp_path))[
                VERSIONS
            ]
    job_ids = (
        md5(f"analystunknown{row['redirect_url']}".encode()).hexdigest() for row in rows
    )
    keyed_rows = [row | {"job_id": job_id} for row, job_id in zip(rows, job_ids)]
    assert_same_rows(merged, reference_versions(keyed_rows))
    assert Snapshot.latest(spark, str(tmp_path)).version == 2
