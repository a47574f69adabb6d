"""Naive reference implementations of the queries. Each yields tuples in the query's column order."""

import math
import re
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise, product
from statistics import fmean, median

from jobsieve.functions.identity import LEGAL_SUFFIXES
from jobsieve.rules import DOMAINS, FLAGS
from tests import plain_rules as rules
from tests.plain_rules import Row, Tables, grouped
from tests.support import TODAY


def _percent(part: int, whole: int) -> float | None:
    return 100 * part / whole if whole else None


def _rank_counts(counts: dict, k: int | None = None) -> list[tuple]:
    sorted_keys = sorted(counts, key=lambda key: (-counts[key], key is not None, key))
    return [(rank, key, counts[key]) for rank, key in enumerate(sorted_keys[:k], 1)]


def _rank_with_shares(counts: dict, whole: int, k: int | None = None) -> list[tuple]:
    return [(*row, _percent(row[-1], whole)) for row in _rank_counts(counts, k)]


def _count_skills(postings: list[Row]) -> Counter:
    return Counter(skill for job in postings for skill in job.skills)


def _count_skill_bundles(postings: list[Row], size: int) -> Counter:
    return Counter(
        bundle for job in postings for bundle in combinations(job.skills, size)
    )


def _mean_skill_count(postings: list[Row]) -> float | None:
    counts = [len(job.skills) for job in postings if job.skills]
    return fmean(counts) if counts else None


def _count_companies(postings: list[Row]) -> int:
    return len({job.company for job in postings} - {None})


def _select_description(job: Row) -> tuple[str, str | None]:
    return (
        ("full", text)
        if (text := job.description_full)
        else ("snippet", job.description_raw)
    )


def project_api_postings(tables: Tables):
    for record in tables.arrivals:
        yield *record.place, record.reason, *(record.values or [None] * 8)


def collect_api_postings(tables: Tables):
    for record in grouped(tables.arrivals, "outcome").get("new", ()):
        title, company, location, text, url, date_posted, *salary_inr = record.values
        yield (
            *(record.job_id, record.page.run_id, title, company, location, url, text),
            *(
                rules.classify_role(title),
                rules.work_mode_of(title, text),
                *rules.experience_in(text),
            ),
            *(
                *rules.normalize_salary(*salary_inr),
                date_posted,
                record.page.run_date,
                "api",
                "clean",
            ),
            tables.skills_in(text),
        )


def ingest_stream(tables: Tables):
    for row in collect_api_postings(tables):
        yield *row[:4], row[5], *row[7:9], *row[14:16], row[-1]


def log_ingest_runs(tables: Tables):
    outcomes = Counter(
        (record.page.run_id, record.outcome) for record in tables.arrivals
    )
    for run_id, pages in grouped(tables.api_pages, "run_id").items():
        counts = [
            outcomes[run_id, outcome] for outcome in ("new", "duplicate", "error")
        ]
        run_date = min(page.run_date for page in pages)
        yield run_id, run_date, "api", "all keywords", sum(counts), *counts


def setup_store(tables: Tables):
    for job in tables.jobs:
        flag = "clean" if job.data_quality_flag is None else job.data_quality_flag
        yield (
            *(
                job.id,
                job.job_id,
                job.title,
                job.title_normalized,
                job.company,
                job.source,
            ),
            *(
                rules.parse_date(job.date_posted),
                job.date_scraped,
                job.is_active != 0,
                flag,
            ),
            job.description_full,
        )


def dedupe_arrivals(tables: Tables):
    seen_ids = {job.job_id for job in tables.jobs}
    for record in tables.feed:
        unkeyed_outcome = "error" if record.title and record.name else "rejected"
        keyed_outcome = "duplicate" if record.job_id in seen_ids else "new"
        yield record.result_id, record.job_id, (
            keyed_outcome if record.job_id else unkeyed_outcome
        )
        seen_ids.add(record.job_id)


def extract_experience(tables: Tables):
    return [
        (record.result_id, *rules.experience_in(record.description))
        for record in tables.feed
    ]


def classify_work_mode(tables: Tables):
    return [
        (x.result_id, rules.work_mode_of(x.title, x.description)) for x in tables.feed
    ]


def normalize_annual_salary(tables: Tables):
    return [
        (x.result_id, *rules.normalize_salary(x.salary_min, x.salary_max))
        for x in tables.feed
    ]


def search_keyword_yield(tables: Tables):
    keywords_per_job = [
        [event.keyword for event in events] for events in tables.sightings.values()
    ]
    for keyword, n in Counter(
        keyword for keywords in keywords_per_job for keyword in keywords
    ).items():
        matches = [keywords for keywords in keywords_per_job if keyword in keywords]
        n_first = sum(keywords[0] == keyword for keywords in matches)
        yield keyword, n, len(matches), n_first, sum(
            len(set(keywords)) == 1 for keywords in matches
        )


def validate_postings(tables: Tables):
    flags = map(rules.flag_of, rules.compute_quality_signals(tables.jobs))
    return [(job.job_id, flag) for job, flag in zip(tables.jobs, flags)]


def quality_signals(tables: Tables):
    for job, signals in zip(tables.jobs, rules.compute_quality_signals(tables.jobs)):
        spam_signals = signals.n_repeats >= 8, signals.is_agency, signals.is_template
        vague_signals = signals.n_words, signals.n_phrases, rules.is_vague(signals)
        yield job.job_id, *spam_signals, *vague_signals, signals.age, (
            signals.age or 0
        ) > 60


def quality_breakdown(tables: Tables):
    flags = Counter(flag for _, flag in validate_postings(tables))
    return [(*row, rank) for rank, *row in _rank_with_shares(flags, len(tables.jobs))]


def repeat_posters(tables: Tables):
    for company, jobs in grouped(tables.jobs, "company").items():
        titles = _rank_counts(Counter(job.title.strip().lower() for job in jobs))
        if repeated := [(title, n) for _, title, n in titles if n >= 8]:
            yield company, *repeated[0], len(repeated), len(jobs)


def repeat_poster_postings(tables: Tables):
    jobs_by_company = grouped(tables.jobs, "company")
    for company, title, n, *_ in repeat_posters(tables):
        yield from (
            (job.job_id, company, job.title, title, n)
            for job in jobs_by_company[company]
        )


def rule_change_impact(tables: Tables):
    transitions = Counter(
        (
            job.data_quality_flag,
            flag,
            job.title_normalized,
            rules.classify_role(job.title),
        )
        for job, (_, flag) in zip(tables.jobs, validate_postings(tables))
    )
    for values, n in transitions.items():
        was_in_cohort = rules.in_cohort(*values[::2])
        is_in_cohort = rules.in_cohort(*values[1::2])
        transition = ("outside", "enters", "leaves", "stays")[
            2 * was_in_cohort + is_in_cohort
        ]
        yield *("(none)" if value is None else value for value in values), transition, n


def quality_threshold_sweep(tables: Tables):
    all_signals = rules.compute_quality_signals(tables.jobs)
    for thresholds in product((20, 40, 60), (4, 8, 16), (30, 60, 90)):
        flags = Counter(rules.flag_of(signals, *thresholds) for signals in all_signals)
        yield *thresholds, flags["likely_spam"], flags["vague"], flags["stale"], flags[
            "clean"
        ]


def fetch_candidates(tables: Tables):
    for job in tables.clean:
        has_boilerplate = rules.contains_any(
            job.description_full, "back to last search"
        )
        if job.url and (has_boilerplate or not job.description_full):
            yield job.job_id, job.title, job.company, job.url, has_boilerplate


def strip_boilerplate(tables: Tables):
    search_form = r"What\?\s*Where\?\s*Search\s*Advanced"
    for job in (job for job in tables.jobs if job.description_full):
        text = job.description_full
        is_portal = (
            "rolefinder.example" in text.lower()
            and "back to last search" in text.lower()
        )
        for pattern in (
            r"rolefinder\.example",
            search_form,
            r"‹?\s*back to last search",
        ):
            text = re.sub(rf"(?i){pattern}\s*", "", text)
        text = re.sub("(?i)^.*?apply for this job", "", text).strip()
        yield job.job_id, is_portal, text if is_portal else job.description_full


def tag_skills(tables: Tables):
    for job, (source, text) in zip(tables.jobs, map(_select_description, tables.jobs)):
        yield job.job_id, source, tables.skills_in(text), len(tables.skills_in(text))


def reextract_skills(tables: Tables):
    texts = {job.job_id: _select_description(job) for job in tables.clean}
    yield from {
        (x.job_id, x.skill, "kept") for x in tables.job_skills if x.job_id not in texts
    }
    for job_id, (source, text) in texts.items():
        yield from ((job_id, skill, source) for skill in tables.skills_in(text))


def retag_summary(tables: Tables):
    counts = [
        len(tables.skills_in(text))
        for _, text in map(_select_description, tables.clean)
    ]
    n, n_tagged = len(counts), sum(map(bool, counts))
    n_full = sum(bool(job.description_full) for job in tables.clean)
    yield n, n_full, n - n_full, sum(counts), n_tagged, _percent(n_tagged, n)


def dictionary_pattern_audit(tables: Tables):
    match_counts = Counter()
    sole_match_counts = Counter()
    title_only_counts = Counter()
    for job in tables.clean:
        matches = tables.patterns_in(_select_description(job)[1])
        skills = Counter(entry.skill for entry in matches)
        match_counts.update(entry.pattern_id for entry in matches)
        sole_match_counts.update(
            entry.pattern_id for entry in matches if skills[entry.skill] == 1
        )
        title_matches = tables.patterns_in(job.title)
        title_only_counts.update(
            entry.pattern_id for entry in title_matches if entry.skill not in skills
        )
    for entry in tables.skill_patterns:
        key = entry.pattern_id
        yield key, entry.skill, entry.pattern, match_counts[key], sole_match_counts[
            key
        ], title_only_counts[key]


def full_text_skill_gain(tables: Tables):
    text_pairs = [(job.description_raw, job.description_full) for job in tables.clean]
    extracted_skills = [
        list(map(tables.skills_in, texts)) for texts in text_pairs if texts[1]
    ]
    for skill in grouped(tables.skill_patterns, "skill"):
        counts = Counter(
            (skill in snippet, skill in full) for snippet, full in extracted_skills
        )
        n_both = counts[True, True]
        n_gained = counts[False, True]
        n_lost = counts[True, False]
        yield skill, n_both + n_lost, n_both + n_gained, n_gained, n_lost, _percent(
            n_gained, n_both + n_gained
        )


def recompute_titles(tables: Tables):
    for job in tables.jobs:
        yield job.job_id, rules.classify_role(job.title), rules.classify_role(
            job.title
        ) != job.title_normalized


def backfill_experience(tables: Tables):
    for job in tables.jobs:
        stored = job.experience_min, job.experience_max, "stored"
        extracted = *rules.experience_in(job.description_full), "full_text"
        candidates = (x for x in (stored, extracted) if x[:2] != (None, None))
        yield job.job_id, *next(candidates, (None, None, "none"))


def mark_inactive_postings(tables: Tables):
    for job in tables.jobs:
        seen_dates = (
            event.seen_at.date() for event in tables.sightings.get(job.job_id, ())
        )
        seen_dates = [day for day in seen_dates if day <= TODAY]
        last_seen = max([job.date_scraped, *seen_dates])
        yield job.job_id, len(seen_dates), last_seen, (TODAY - last_seen).days <= 30


def cohort_tags(tables: Tables):
    return [
        (x.job_id, x.role, x.company, skill)
        for x in tables.market
        for skill in x.skills
    ]


def top_skills(tables: Tables):
    return _rank_with_shares(_count_skills(tables.market), len(tables.market), 15)


def raw_feed_top_skills(tables: Tables):
    postings = [
        Row(
            title=x.title,
            company=x.name,
            description_raw=x.description,
            date_posted=day,
        )
        for x, *_ in tables.sightings.values()
        for day in [(x.created or "")[:10]]
    ]
    cohort = [
        Row(skills=tables.skills_in(job.description_raw))
        for job, signals in zip(postings, rules.compute_quality_signals(postings))
        if rules.in_cohort(rules.flag_of(signals), rules.classify_role(job.title))
    ]
    return _rank_with_shares(_count_skills(cohort), len(cohort), 15)


def domain_demand(tables: Tables):
    domains = {
        skill: n
        for skill, n in _count_skills(tables.market).items()
        if skill in DOMAINS
    }
    return _rank_with_shares(domains, len(tables.market))


def top_skill_pairs(tables: Tables):
    pairs = _rank_with_shares(
        _count_skill_bundles(tables.market, 2), len(tables.market), 10
    )
    return [(rank, *pair, n, pct) for rank, pair, n, pct in pairs]


def skill_pair_lift(tables: Tables):
    counts = _count_skills(tables.market)
    n_jobs = len(tables.market)
    for (a, b), n in _count_skill_bundles(tables.market, 2).items():
        shares = (_percent(n, total) for total in (n_jobs, counts[a], counts[b]))
        yield a, b, n, counts[a], counts[b], *shares, n * n_jobs / (
            counts[a] * counts[b]
        )


def weekly_skill_trend(tables: Tables):
    def compute_share(skill: str, week_starts: list) -> float | None:
        jobs = [
            job
            for week_start in week_starts
            for job in jobs_by_week.get(week_start, ())
        ]
        return _percent(sum(skill in job.skills for job in jobs), len(jobs))

    jobs_by_week = grouped(
        tables.market, lambda x: x.date_scraped - timedelta(x.date_scraped.weekday())
    )
    for (week, jobs), skill in product(
        jobs_by_week.items(), _count_skills(tables.market)
    ):
        week_starts = [week - timedelta(weeks=lag) for lag in range(4)]
        shares = (
            compute_share(skill, window)
            for window in (week_starts[:1], week_starts[1:2], week_starts)
        )
        yield week, skill, _count_skills(jobs)[skill], len(jobs), *shares


def top_entry_postings(tables: Tables):
    entry_jobs = {
        job.job_id: job for job in tables.market if job.is_entry and job.skills
    }
    for rank, key, n in _rank_counts(
        {key: len(job.skills) for key, job in entry_jobs.items()}, 5
    ):
        yield rank, key, entry_jobs[key].title, entry_jobs[key].company, n


def entry_skill_gap(tables: Tables):
    for role, jobs in grouped(tables.market, "role").items():
        segments = [
            [job for job in jobs if job.is_entry == is_entry]
            for is_entry in (True, False)
        ]
        for skill in _count_skills(jobs):
            counts = [_count_skills(segment)[skill] for segment in segments]
            entry_pct, other_pct = map(_percent, counts, map(len, segments))
            ratio = (
                entry_pct / other_pct if entry_pct is not None and other_pct else None
            )
            yield role, skill, *counts, entry_pct, other_pct, ratio


def entry_label_mismatch(tables: Tables):
    for company, jobs in grouped(
        (job for job in tables.market if job.is_entry), "company"
    ).items():
        mismatch_flags = [
            ((job.experience_min or 0) > 2, len(job.skills) >= 5) for job in jobs
        ]
        n = sum(map(any, mismatch_flags))
        yield company, len(jobs), *map(sum, zip(*mismatch_flags)), n, _percent(
            n, len(jobs)
        )


def role_demand(tables: Tables):
    return _rank_with_shares(
        Counter(job.role for job in tables.market), len(tables.market)
    )


def role_skill_matrix(tables: Tables):
    for role, jobs in grouped(tables.market, "role").items():
        for skill, n in _count_skills(jobs).items():
            yield role, skill, n, len(jobs), _percent(n, len(jobs))


def top_skills_by_role(tables: Tables):
    for role, jobs in grouped(tables.market, "role").items():
        yield from (
            (role, *row)
            for row in _rank_with_shares(_count_skills(jobs), len(jobs), 5)
            if len(jobs) >= 20
        )


def role_similarity(tables: Tables):
    rates_by_role = {
        role: Counter(
            {skill: Fraction(n, len(jobs)) for skill, n in _count_skills(jobs).items()}
        )
        for role, jobs in grouped(tables.market, "role").items()
        if len(jobs) >= 20 and _count_skills(jobs)
    }
    for (a, rates_a), (b, rates_b) in combinations(sorted(rates_by_role.items()), 2):
        norm_product = math.hypot(*rates_a.values()) * math.hypot(*rates_b.values())
        diffs = {
            skill: abs(rates_a[skill] - rates_b[skill]) for skill in rates_a | rates_b
        }
        yield a, b, sum(
            rates_a[skill] * rates_b[skill] for skill in rates_a
        ) / norm_product, _rank_counts(diffs)[0][1]


def skill_salary_premium(tables: Tables):
    jobs_with_salary = (
        job for job in tables.market if 0 < (job.salary_min or 0) <= 200
    )
    for role, jobs in grouped(jobs_with_salary, "role").items():
        for skill in _count_skills(jobs):
            skill_salaries = [job.salary_min for job in jobs if skill in job.skills]
            other_salaries = [job.salary_min for job in jobs if skill not in job.skills]
            comparison = (
                (
                    median(other_salaries),
                    median(skill_salaries) / median(other_salaries),
                )
                if other_salaries
                else [None] * 2
            )
            yield role, skill, len(skill_salaries), len(other_salaries), median(
                skill_salaries
            ), *comparison


def top_companies(tables: Tables):
    return _rank_with_shares(
        Counter(job.company for job in tables.market), len(tables.market), 15
    )


def market_kpis(tables: Tables):
    cohort = tables.market
    n_tagged = sum(bool(job.skills) for job in cohort)
    n_entry = sum(x.is_entry for x in cohort)
    metrics = (
        _count_companies(cohort),
        len(_count_skills(cohort)),
        _mean_skill_count(cohort),
    )
    yield len(cohort), n_tagged, *metrics, n_entry, _percent(n_entry, len(cohort))


def dashboard_extract(tables: Tables):
    for job in tables.market:
        fields = (
            job.job_id,
            job.title,
            job.role,
            job.company,
            job.work_mode,
            job.date_scraped,
        )
        yield *fields, job.is_entry, job.skills, len(job.skills)


def dashboard_slices(tables: Tables):
    def get_cube_keys(job: Row):
        values = (
            job.role,
            "unknown" if job.work_mode is None else job.work_mode,
            job.source,
        )
        return product(*((value, "(all)") for value in values))

    expanded = (
        Row(**vars(job), setting=key)
        for job in tables.market
        for key in get_cube_keys(job)
    )
    for cube_key, jobs in grouped(expanded, "setting").items():
        n_entry = sum(job.is_entry for job in jobs)
        yield *cube_key, len(jobs), n_entry, _count_companies(jobs), _mean_skill_count(
            jobs
        )


def health_check_report(tables: Tables):
    cohort = tables.market
    n_all = len(tables.jobs)
    n_clean = len(tables.clean)
    yield "overall", "all", n_all, _percent(n_all, n_all)
    yield "overall", "clean", n_clean, _percent(n_clean, n_all)
    yield "overall", "cohort", len(cohort), _percent(len(cohort), n_clean)
    modes = Counter(job.work_mode for job in cohort)
    coverage = {
        "salary": sum(job.salary_min is not None for job in cohort),
        "experience": sum(job.experience_min is not None for job in cohort),
        **{mode: modes[mode] for mode in ("remote", "hybrid", "onsite")},
        "tagged": sum(bool(job.skills) for job in cohort),
        "untagged": sum(not job.skills for job in cohort),
        "entry_level": sum(job.is_entry for job in cohort),
    }
    yield from (
        ("coverage", x, n, _percent(n, len(cohort)) or 0.0) for x, n in coverage.items()
    )
    yield from (("company", *row) for _, *row in top_companies(tables)[:10])
    roles = Counter(job.title_normalized for job in tables.clean)
    yield from (("role", *row) for _, *row in _rank_with_shares(roles, n_clean))


def dataset_funnel(tables: Tables):
    return [
        row for section, *row in health_check_report(tables) if section == "overall"
    ]


def field_coverage(tables: Tables):
    return [
        row for section, *row in health_check_report(tables) if section == "coverage"
    ]


def role_spread(tables: Tables):
    roles = _rank_with_shares(
        Counter(job.title_normalized for job in tables.clean), len(tables.clean)
    )
    return [(*row, not rules.in_cohort("clean", row[1])) for row in roles]


def company_name_audit(tables: Tables):
    jobs_by_company = grouped(tables.market, "company")
    n_distinct = _count_companies(tables.market)
    for name, jobs in jobs_by_company.items():
        yield name, len(jobs), bool(name) and name != name.strip(), n_distinct, len(
            jobs_by_company
        )


def company_name_variants(tables: Tables):
    names = (job.company for job in tables.market if job.company is not None)
    for key, raw_names in grouped(
        names, lambda name: " ".join(name.lower().split())
    ).items():
        if len(variants := Counter(raw_names)) > 1:
            yield key, _rank_counts(variants)[0][1], sorted(variants), len(
                variants
            ), len(raw_names)


def resolve_employers(tables: Tables):
    jobs_by_company = grouped(tables.jobs, "company")
    match_keys = {}
    for name, jobs in jobs_by_company.items():
        tokens = re.findall(r"[^\W_]+", (name or "").lower())
        while len(tokens) > 1 and tokens[-1] in LEGAL_SUFFIXES:
            tokens.pop()
        if (normalized := "".join(tokens)) not in ("", "unknown"):
            hosts = (rules.extract_host(job.url) for job in jobs)
            match_keys[name] = {
                normalized,
                *(host for host in hosts if host.startswith("careers.")),
            }
    for name, component in rules.find_connected_components(match_keys).items():
        job_counts = {alias: len(jobs_by_company[alias]) for alias in component}
        yield name, _rank_counts(job_counts)[0][1], len(component), sum(
            job_counts.values()
        )


def top_employers(tables: Tables):
    employer_by_name = {
        name: employer for name, employer, *_ in resolve_employers(tables)
    }
    names_by_employer = grouped(
        (x.company for x in tables.market if x.company in employer_by_name),
        employer_by_name.get,
    )
    job_counts = {employer: len(names) for employer, names in names_by_employer.items()}
    for rank, employer, *metrics in _rank_with_shares(
        job_counts, len(tables.market), 15
    ):
        yield rank, employer, len(set(names_by_employer[employer])), *metrics


def repost_families(tables: Tables):
    def get_match_keys(job: Row) -> set:
        company, title, text = map(
            rules.squeezed, (job.company, job.title, job.description_raw)
        )
        key_is_valid = {
            (company, title): company not in ("", "unknown"),
            text: len(text.split()) >= 40,
        }
        return set(filter(key_is_valid.get, key_is_valid))

    jobs = {(job.date_scraped, job.job_id): job for job in tables.jobs}
    for key, component in rules.find_connected_components(
        {key: get_match_keys(job) for key, job in jobs.items()}
    ).items():
        companies = {jobs[member].company for member in component} - {None}
        yield key[1], min(component)[1], len(component), len(
            set(map(rules.squeezed, companies))
        )


def skill_demand_per_opening(tables: Tables):
    family_by_job = {job_id: family for job_id, family, *_ in repost_families(tables)}
    n_openings = len({family_by_job[job.job_id] for job in tables.market})
    for skill, n in _count_skills(tables.market).items():
        n_skill_openings = len(
            {family_by_job[job.job_id] for job in tables.market if skill in job.skills}
        )
        yield skill, n, n_skill_openings, _percent(n, len(tables.market)), _percent(
            n_skill_openings, n_openings
        )


def store_integrity_audit(tables: Tables):
    def exceeds(left, right) -> bool:
        return None not in (left, right) and left > right

    def has_key_mismatch(job: Row) -> bool:
        return job.job_id != rules.compute_job_id(
            job.title, job.company or "", job.url or ""
        )

    tags, jobs = tables.job_skills, tables.jobs
    jobs_by_id = grouped(jobs, "job_id")
    skills = grouped(tables.skill_patterns, "skill")
    yield "orphan_tag", sum(tag.job_id not in jobs_by_id for tag in tags), len(tags)
    yield "repeated_tag", len(tags) - len(grouped(tags, "job_id", "skill")), len(tags)
    yield "unknown_skill", sum(tag.skill not in skills for tag in tags), len(tags)
    checks = {
        "bad_date": lambda job: not rules.parse_date(job.date_posted),
        "posted_after_scraped": lambda x: exceeds(
            rules.parse_date(x.date_posted), x.date_scraped
        ),
        "reversed_experience": lambda job: exceeds(
            job.experience_min, job.experience_max
        ),
        "reversed_salary": lambda job: exceeds(job.salary_min, job.salary_max),
        "bad_flag": lambda job: job.data_quality_flag not in FLAGS,
        "key_mismatch": has_key_mismatch,
    }
    yield from (
        (name, sum(map(is_invalid, jobs)), len(jobs))
        for name, is_invalid in checks.items()
    )


def reconcile_run_log(tables: Tables):
    runs_by_key = grouped(tables.scrape_log, "run_date", "source")
    stored_counts = Counter((job.date_scraped, job.source) for job in tables.jobs)
    for key in runs_by_key.keys() | stored_counts.keys():
        runs, n = runs_by_key.get(key, []), stored_counts[key]
        n_logged = sum(run.new_added or 0 for run in runs)
        totals = [
            sum(filter(None, (run.new_added, run.duplicates, run.errors)))
            for run in runs
        ]
        n_unbalanced = sum(run.total_found != total for run, total in zip(runs, totals))
        status = (
            "ok" if n == n_logged else "store_short" if n < n_logged else "log_short"
        )
        yield *key, len(runs), n_logged, n, n_unbalanced, status if runs else "unlogged"


def stream_repeat_poster_alerts(tables: Tables):
    for key, jobs in grouped(
        tables.jobs, lambda x: (x.company, x.title.strip().lower())
    ).items():
        if len(scrape_dates := sorted(job.date_scraped for job in jobs)) >= 8:
            yield *key, len(scrape_dates), scrape_dates[0], scrape_dates[7]


def stream_daily_skill_demand(tables: Tables):
    distinct_rows = {
        (record.seen_at.date(), skill, record.job_id)
        for record in tables.feed
        for skill in tables.skills_in(record.description)
        if record.job_id
    }
    return [(*key, n) for key, n in Counter(row[:2] for row in distinct_rows).items()]


def stream_fetch_health(tables: Tables):
    def truncate_to_hour(fetch: Row):
        return fetch.fetched_at.replace(minute=0, second=0, microsecond=0)

    unique_fetches = {fetch.fetch_id: fetch for fetch in tables.page_fetches}.values()
    for hour, fetches in grouped(unique_fetches, truncate_to_hour).items():
        statuses = Counter(
            fetch.status if fetch.error_kind is None else None for fetch in fetches
        )
        counts = (statuses[200], statuses[None], statuses[403] + statuses[429])
        n = len(fetches)
        yield hour, n, *counts, n - sum(counts), _percent(n - statuses[200], n)


def stream_listing_spells(tables: Tables):
    for job_id, events in tables.sightings.items():
        times = [event.seen_at for event in events]
        session_breaks = [
            i
            for i in range(1, len(events))
            if times[i] - times[i - 1] > timedelta(weeks=1)
        ]
        for start, stop in pairwise([0, *session_breaks, len(events)]):
            yield job_id, times[start], times[stop - 1], stop - start
