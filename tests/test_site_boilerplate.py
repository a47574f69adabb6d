"""Test site boilerplate detection against the reference HTML parser. Inline pages are synthetic."""

from collections import defaultdict

from jobsieve.cli import main
from jobsieve.plans.landing import BOILERPLATE
from jobsieve.queries import curation
from jobsieve.sources.snapshots import Snapshot
from tests import plain
from tests.plain_rules import extract_host, squeezed
from tests.support import assert_same_rows, read_rows, make_words, write_table
from tests.test_html_queries import expected_rows


def reference_phrases(data_dir: str) -> list[dict]:
    gated_rows = expected_rows(curation.gate_fetched_text, data_dir)
    accepted_texts = {row["fetch_id"]: squeezed(row["text"]) for row in gated_rows}
    host_jobs = defaultdict(set)
    phrase_jobs = defaultdict(set)
    leaked_jobs = defaultdict(set)
    for page in read_rows(data_dir, "page_fetches"):
        if page["status"] == 200 and page["error_kind"] is None:
            host = extract_host(page["url"])
            host_jobs[host].add(page["job_id"])
            for phrase in map(squeezed, plain.extract_visible_texts(page["html"])):
                phrase_jobs[host, phrase].add(page["job_id"])
                if phrase in accepted_texts[page["fetch_id"]]:
                    leaked_jobs[host, phrase].add(page["job_id"])
    return [
        {
            "host": host,
            "phrase": phrase,
            "n_host": len(host_jobs[host]),
            "n_postings": len(job_ids),
            "n_leaked": len(leaked_jobs[host, phrase]),
        }
        for (host, phrase), job_ids in phrase_jobs.items()
        if len(job_ids) >= max(5, len(host_jobs[host]) / 5)
    ]


def test_boilerplate_matches_reference(spark, data_dir):
    assert_same_rows(
        curation.discover_site_boilerplate(spark, data_dir), reference_phrases(data_dir)
    )


def test_thresholds_count_postings_and_leaks_require_accepted_text(
    spark, no_broadcast, tmp_path
):
    portal_links = "<a>rolefinder.example</a><a>back to last search</a>"
    pages = [
        (
            1,
            f"<p>Accept\xa0 COOKIES</p><p>accept cookies</p><p>twice</p>{portal_links}{make_words(90, 'a')}",
        ),
        (1, "<p>accept cookies</p><p>twice</p>"),
        (2, f"<p>accept cookies</p><p>twice</p>{portal_links}"),
        (
            3,
            f"{portal_links}<p>accept cookies</p>Apply for this job we accept cookies {make_words(90)}",
        ),
        (4, "<nav>accept cookies</nav>"),
        (5, None),
        (6, ""),
    ]
    rows = [
        {"job_id": f"job{job_number}", "url": url, "status": 200, "html": html}
        for url, host_pages in (
            ("x://Small.example:1", pages),
            ("x://large.example", [*pages, (7, "")]),
        )
        for job_number, html in host_pages
    ]
    fetches_path = write_table(tmp_path / "downloads.parquet", "page_fetches", rows)
    output = str(tmp_path / "output")
    main(
        [
            "boilerplate",
            fetches_path,
            output,
            "--min-postings",
            "3",
            "--min-percent",
            "50",
        ]
    )
    assert sorted(Snapshot.latest(spark, output).read(BOILERPLATE).collect()) == [
        ("small.example", "accept cookies", 6, 3, 2),
        ("small.example", "back to last search", 6, 3, 0),
        ("small.example", "rolefinder.example", 6, 3, 0),
    ]
