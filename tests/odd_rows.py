"""A small dataset of edge-case rows. All malformed text is synthetic test data."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from jobsieve.sources.schemas import INPUT_SCHEMAS
from tests.support import make_posting, read_rows, make_words

_NON_NULL_COLUMNS = {
    "jobs": {"id", "job_id", "title", "source", "date_scraped"},
    "scrape_log": {"id", "run_date", "source"},
    "api_results": {"result_id", "seen_at", "keyword"},
    "page_fetches": {"fetch_id", "job_id", "url", "fetched_at"},
}
_TABLES_WITH_DUPLICATES = ("api_pages", "listing_pages", "api_results", "page_fetches")

_TEXTS = (
    "",
    " \xa0\u2003\n",
    "sql\xa0server, MySQL_8, ésql, sqlé, (SQL), ML/AI, css3, P&L",
    "build a\ndashboard; design a\rdashboard; scikit\nlearn",
    "99999999999-3 years, or 2147483647+ years",
    "2147483647+ years",
    "minimum\u20034\xa0years " + make_words(80),
    "RoleFinder.Example What?Where? Search\tAdvanced ‹\xa0BACK TO LAST SEARCH "
    "x Apply for this job y",
    "rolefinder.example  back to last search \n Apply for this job stays",
    "Freshers can apply. WALK-IN INTERVIEW. " + make_words(60),
)
_NAMES = (
    None,
    "",
    " ",
    "Unknown",
    "unknown ",
    "Ltd",
    "Pvt. Ltd.",
    "A-B Inc",
    "ab",
    "AB\xa0",
    "Äb",
)
_TITLES = (
    "",
    " ",
    "\xa0Hiring\u2003for MIS",
    "Require an",
    "JUNIOR devops",
    "Analysis Manager",
)
_DATES = (
    "2024-1-1",
    "2023-12-31",
    "2024-02-30",
    "2024-02-01 ",
    "0000-01-01",
    "24-02-01",
    "2030-1-1",
)
_URLS = (
    None,
    "",
    "careers.ab.example",
    "HTTP://Careers.AB.example:80/x",
    "x://careers.ab.example#y",
)

_RESULTS = (
    None,
    7,
    "text",
    '{"title": "JSON inside a string"}',
    [{"title": "In a list"}],
    {},
    {"title": 5},
    {"Title": "Wrong case"},
    {"title": " "},
    {"title": "A", "company": {}, "location": {}},
    {"title": "A", "company": {"display_name": 1}},
    {"title": "A", "company": [], "location": None},
    {
        "title": "A",
        "location": {"display_name": None},
        "description": 3,
        "redirect_url": "a",
    },
    {"title": "A", "created": 20240201},
    {
        "title": "B",
        "created": "2024-2-3",
        "salary_min": "450000",
        "salary_max": 1.2345e6,
    },
    {
        "title": "C",
        "created": "2024-2-3T10:00",
        "salary_min": "4 lakh",
        "salary_max": {"a": 1},
    },
    {
        "title": "D",
        "redirect_url": None,
        "terms": {"title": "Nested", "redirect_url": "n"},
    },
)

_DUPLICATE_KEYS_JSON = """{"results": null, "results": [
{"title": null, "title": "E", "company": {"display_name": "", "display_name": "Last"}},
{"title": "F", "title": ""}, {"title": "G", "redirect_url": "g", "redirect_url": null}]}"""

_CARDS = """<div class="jobTuple"><div class=jobTupleHeader>
<a class="title" href=/a/>Ops &amp;amp; MIS </a><a class="x-COMPANY">A<b> B </b></a></div>
<p class="Expired">5-10 Years<p class="sal">5 Lacs P.A.
</div><div class="jobTuple"><a title>Remote SQL</a><ul class="Tags"><li>R<li> <li>Power BI</ul>
<span class="sal"/>1,20,000-.5</span></div><div class="jobTuple"><a class=title>x</a>
<span class="comp-name">&nbsp;</span></div><DIV CLASS="jobTuple"><a class="title">Cut off"""

_PAGES = (
    "",
    "plain text, 1 < 2 > 0 &lt;b&gt; &amp;lt;",
    "<div><nav>hidden<p>too</div>shown</nav>also",
    "<header/>shown<footer>hidden to the end",
    "<p title='>'>a</p></span>b<br>c<!-- <p>d</p> --><SCRIPT>'</p>'</SCRIPT >e",
    f"<p>{'x' * 299}</p>",
    f"<p>{'📊' * 300}</p>",
    f"<p>{'📊' * 5001}</p>",
    f"<p>rolefinder.example ‹ back to last search {'y' * 400} Apply for this job short</p>",
)


def make_edge_case_tables(sample_dir: Path) -> dict[str, list[dict]]:
    rng = random.Random(7)
    tables = {name: read_rows(sample_dir, name) for name in INPUT_SCHEMAS}
    for name, required_cols in _NON_NULL_COLUMNS.items():
        for row in tables[name]:
            row_rng = random.Random(repr(row))
            null_cols = [
                key
                for key in row
                if key not in required_cols and row_rng.random() < 0.05
            ]
            row.update(dict.fromkeys(null_cols))
    for name, rows in _make_extra_rows(rng).items():
        tables[name] += rows
    for name in _TABLES_WITH_DUPLICATES:
        tables[name] += rng.sample(tables[name], 5) + tables[name][-1:] * 20
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_extra_rows(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    base_time = datetime(2024, 2, 18, 12, tzinfo=UTC)
    base_page = {
        "run_id": 5,
        "run_date": date(2024, 2, 29),
        "keyword": "odd",
        "page": 1,
    }
    body = json.dumps({"results": _RESULTS})
    malformed_bodies = body + "]}", body[:-1], '{"results": {}}', "[]", "null"
    bodies = (*malformed_bodies, f" {body}\n", _DUPLICATE_KEYS_JSON)
    jobs = [
        make_posting(
            i,
            title=pick(_TITLES + ("Data Analyst",) * 4),
            company=pick(_NAMES + (None,) * 3),
            url=pick(_URLS),
            date_posted=pick(_DATES),
            date_scraped=date(2023, 10, 1) + timedelta(days=pick((0, 1, 8, 29))),
            description_raw=pick(_TEXTS),
            description_full=pick((None, *_TEXTS)),
            salary_min=pick((None, 0.0, -1.0, 3.5, 4.0, 200.0, 200.5)),
            data_quality_flag=pick(("clean", "clean", "clean", "CLEAN", None)),
        )
        for i in range(9000, 9120)
    ]
    skills = ("SQL", "sql", "Snowflake", "Ünknown", "")
    tagged_ids = (
        ["job9000"] * 200 + ["nobody"] * 3 + [pick(jobs)["job_id"] for _ in range(200)]
    )
    return {
        "jobs": jobs,
        "job_skills": [
            {"id": 10**6 + i, "job_id": job_id, "skill": pick(skills)}
            for i, job_id in enumerate(tagged_ids)
        ],
        "api_pages": [
            base_page | {"keyword_seq": i, "status": 200, "body": text}
            for i, text in enumerate(bodies)
        ],
        "listing_pages": [base_page | {"keyword_seq": 1, "html": _CARDS}],
        "api_results": [
            {
                "result_id": 10**6 + i,
                "seen_at": base_time
                + timedelta(hours=168 * pick(range(-9, 4)), microseconds=pick((0, 1))),
                "keyword": pick(("odd", "Odd")),
                "title": pick(("Data Analyst", " DATA analyst\xa0", "Trainee")),
                "company": pick(
                    (None, {"display_name": None}, {"display_name": "unknown"})
                ),
                "description": pick(_TEXTS),
                "redirect_url": pick(("", " ", "u", "U")),
                "salary_min": pick(
                    (None, 0.0, 499.0, 500.0, 267500.0, float("nan"), float("inf"))
                ),
                "salary_max": pick((None, 1e6, 1234567.0)),
            }
            for i in range(80)
        ],
        "page_fetches": [
            {
                "fetch_id": 10**6 + i,
                "job_id": pick(jobs[:40])["job_id"],
                "url": pick(_URLS[1:]),
                "fetched_at": base_time + timedelta(minutes=pick((0, 59, 60))),
                "status": pick((200,) * 8 + (None, 403)),
                "error_kind": pick((None,) * 8 + ("", "ssl")),
                "error_message": pick((None, "é" * 120)),
                "html": _PAGES[i % len(_PAGES)],
            }
            for i in range(72)
        ],
    }
