"""Naive reference implementations of the per-posting rules and the tables derived from them."""

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace as Row

from jobsieve.rules import ENTRY_LEVEL_WORDS, QualityRules
from jobsieve.sources.schemas import INPUT_SCHEMAS
from tests.support import TODAY, read_rows

_RULES = QualityRules()


def grouped(rows: Iterable, *keys: str | Callable) -> dict:
    key_fn = keys[0] if callable(keys[0]) else attrgetter(*keys)
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return dict(groups)


def find_connected_components(
    keys_by_node: dict[object, set],
) -> dict[object, frozenset]:
    """Map each node to its connected component, linking nodes that share a key."""
    components = {node: frozenset([node]) for node in keys_by_node}
    node_by_key = {}
    for node, keys in keys_by_node.items():
        merged = components[node].union(
            *(components[node_by_key.setdefault(key, node)] for key in keys)
        )
        components.update(dict.fromkeys(merged, merged))
    return components


def squeezed(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def extract_host(url: str | None) -> str:
    return re.split("[/:?#]", (url or "").partition("://")[2])[0].lower()


def contains_any(text: str | None, *phrases: str) -> bool:
    return any(phrase in (text or "").lower() for phrase in phrases)


def compute_job_id(title: str, company: str, url: str) -> str:
    content = title.strip().lower() + company.strip().lower() + url.strip()
    return hashlib.md5(content.encode()).hexdigest()


def parse_date(text: str | None) -> date | None:
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def classify_role(title: str) -> str:
    is_analyst = contains_any(title, "analyst", "analytics")
    is_other_role = contains_any(
        title, "engineer", "developer", "scientist", "architect", "writer"
    )
    is_manager = contains_any(title, "manager") and not contains_any(title, "analy")
    role_matches = {
        "Not Analyst Role": is_manager or (is_other_role and not is_analyst),
        "MIS Analyst": contains_any(title, "mis"),
        "Business Analyst": contains_any(title, "business analyst"),
        "Operations Analyst": contains_any(title, "operations", "ops"),
        "Reporting Analyst": contains_any(title, "reporting"),
        "Data Analyst": contains_any(title, "data analyst"),
        "Data/Analytics Analyst": is_analyst,
    }
    return next(filter(role_matches.get, role_matches), "Other Analyst")


def work_mode_of(title: str | None, description: str | None) -> str:
    text = f"{title or ''} {description or ''}"
    if contains_any(text, "remote", "work from home"):
        return "remote"
    return "hybrid" if contains_any(text, "hybrid") else "onsite"


def experience_in(description: str | None) -> tuple:
    text, years = (description or "").lower(), (math.inf, math.inf)
    if contains_any(text, "fresher", "fresh graduate", "entry level"):
        years = 0, 0
    elif match := re.search(r"([0-9]+)\s*[-–to]+\s*([0-9]+)\s*year", text):
        years = int(match[1]), int(match[2])
    elif match := re.search(r"([0-9]+)\s*\+\s*year", text):
        years = int(match[1]), int(match[1]) + 2
    elif match := re.search(r"minimum\s*([0-9]+)\s*year", text):
        years = int(match[1]), int(match[1])
    return tuple(bound if bound < 2**31 else None for bound in years)


def normalize_salary(*rupees: float | None) -> tuple:
    is_valid = [amount is not None and math.isfinite(amount) for amount in rupees]
    low, high = (
        math.floor(x / 1000 + 0.5) / 100 if ok else None
        for x, ok in zip(rupees, is_valid)
    )
    return low, high, f"{low}-{high} LPA" if low else "Not Disclosed"


def compute_quality_signals(postings: list[Row]) -> list[Row]:
    title_counts = Counter((job.company, job.title.strip().lower()) for job in postings)
    max_repeats = {
        company: n for (company, _), n in reversed(title_counts.most_common())
    }
    template_pattern = "|".join(_RULES.title_templates)
    return [
        Row(
            n_repeats=max_repeats[job.company],
            is_agency=contains_any(job.company, *_RULES.agency_phrases),
            is_template=bool(re.match(template_pattern, job.title.strip().lower())),
            n_words=len((job.description_raw or "").split()),
            n_phrases=sum(
                contains_any(job.description_raw, phrase)
                for phrase in _RULES.stock_phrases
            ),
            age=(
                (TODAY - posted).days
                if (posted := parse_date(job.date_posted))
                else None
            ),
        )
        for job in postings
    ]


def is_vague(signals: Row, min_words: int = 40) -> bool:
    return signals.n_words < min_words or (
        signals.n_words < 80 and signals.n_phrases >= 2
    )


def flag_of(
    signals: Row, min_words: int = 40, min_repeats: int = 8, stale_days: int = 60
) -> str:
    if signals.n_repeats >= min_repeats or signals.is_agency or signals.is_template:
        return "likely_spam"
    if is_vague(signals, min_words):
        return "vague"
    return "stale" if (signals.age or 0) > stale_days else "clean"


def in_cohort(flag: str | None, role: str | None) -> bool:
    return flag == "clean" and role not in (None, "Not Analyst Role")


def project_result(result: object, run_date: date) -> tuple:
    """Return `(reject_reason,)` for an invalid search result, else `(None, *posting_values)`."""

    def get_string(record: dict, key: str, default: str = "") -> str | None:
        return value if isinstance(value := record.get(key, default), str) else None

    def parse_float(value: object) -> float | None:
        try:
            return None if isinstance(value, bool) else float(value)
        except (TypeError, ValueError):
            return None

    if not isinstance(result, dict) or not get_string(result, "title"):
        return ("title",)
    company = result.get("company", {})
    location = result.get("location", {})
    if not isinstance(company, dict) or not get_string(
        company, "display_name", "Unknown"
    ):
        return ("company",)
    if not isinstance(location, dict):
        return ("location",)
    if (created := get_string(result, "created")) is None:
        return ("created",)
    return (
        *(None, result["title"], get_string(company, "display_name", "Unknown")),
        *(
            get_string(location, "display_name", "Bangalore"),
            get_string(result, "description"),
        ),
        *(
            get_string(result, "redirect_url"),
            parse_date(created[:10]) if created else run_date,
        ),
        *(parse_float(result.get("salary_min")), parse_float(result.get("salary_max"))),
    )


class Tables:
    """A directory's input tables loaded as lists of rows, plus the datasets derived from them."""

    def __init__(self, data_dir: str) -> None:
        for name in INPUT_SCHEMAS:
            setattr(self, name, [Row(**row) for row in read_rows(data_dir, name)])
        self.skill_patterns.sort(key=attrgetter("skill_seq", "skill"))
        self._matches = {}

    def patterns_in(self, text: str | None) -> list[Row]:
        lowered = (text or "").lower()
        if lowered not in self._matches:
            matches = [
                row for row in self.skill_patterns if re.search(row.pattern, lowered)
            ]
            self._matches[lowered] = matches
        return self._matches[lowered]

    def skills_in(self, text: str | None) -> list[str]:
        return list(dict.fromkeys(row.skill for row in self.patterns_in(text)))

    @cached_property
    def clean(self) -> list[Row]:
        return [job for job in self.jobs if job.data_quality_flag == "clean"]

    @cached_property
    def market(self) -> list[Row]:
        tags_by_job = grouped(self.job_skills, "job_id")
        return [
            Row(
                **vars(job),
                role=job.title_normalized,
                is_entry=contains_any(job.title, *ENTRY_LEVEL_WORDS),
                skills=sorted({tag.skill for tag in tags_by_job.get(job.job_id, ())}),
            )
            for job in self.jobs
            if in_cohort(job.data_quality_flag, job.title_normalized)
        ]

    @cached_property
    def feed(self) -> list[Row]:
        """Deduplicated results in arrival order, with the company `name` and `job_id` added."""
        results = {row.result_id: row for row in self.api_results}.values()
        for row in results:
            name = (row.company or {}).get("display_name")
            row.name = "Unknown" if name is None else name
            has_key = row.title and row.name and row.redirect_url is not None
            row.job_id = (
                compute_job_id(row.title, row.name, row.redirect_url)
                if has_key
                else None
            )
        return sorted(results, key=attrgetter("seen_at", "result_id"))

    @cached_property
    def sightings(self) -> dict[str, list[Row]]:
        return grouped((row for row in self.feed if row.job_id), "job_id")

    @cached_property
    def arrivals(self) -> list[Row]:
        """Search page results in arrival order, each labeled with its `outcome`."""
        page_key = attrgetter("run_id", "keyword_seq", "page")
        records = []
        ended_searches = set()
        for key, page in sorted({page_key(row): row for row in self.api_pages}.items()):
            try:
                results = json.loads(page.body)["results"]
            except (KeyError, TypeError, ValueError):
                results = None
            if page.status != 200 or not isinstance(results, list) or not results:
                ended_searches.add(key[:2])
            for pos, result in enumerate([] if key[:2] in ended_searches else results):
                reason, *values = project_result(result, page.run_date)
                records.append(
                    Row(page=page, place=(*key, pos), reason=reason, values=values)
                )
        records.sort(key=attrgetter("page.run_date", "place"))
        seen_ids = {job.job_id for job in self.jobs}
        for row in records:
            row.outcome = "rejected" if row.reason else "error"
            if not row.reason and (url := row.values[4]) is not None:
                row.job_id = compute_job_id(*row.values[:2], url)
                row.outcome = "duplicate" if row.job_id in seen_ids else "new"
                seen_ids.add(row.job_id)
        return records
