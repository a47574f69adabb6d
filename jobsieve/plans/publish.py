"""Jobs that write reports from a single snapshot of the store to an output folder.

Each job atomically overwrites its output tables. Read them with
`Snapshot.latest(spark, output).read(name)`.
"""

from datetime import date

from pyspark.sql import DataFrame

from jobsieve.config import DEFAULT_CONFIG, Config
from jobsieve.functions.skills import SkillDictionary
from jobsieve.operators import (
    dashboard,
    findings,
    full_text,
    health,
    integrity,
    quality,
    robustness,
    roles,
    study_history,
)
from jobsieve.operators.cohort import build_market
from jobsieve.operators.tagging import explode_skills
from jobsieve.plans.result import JobResult
from jobsieve.rules import PageRules, ReportRules
from jobsieve.sources.schemas import POSTINGS, TAGS
from jobsieve.sources.scratch import materialize
from jobsieve.sources.snapshots import Changes, Snapshot
from jobsieve.sources.store import Store


def publish_findings(
    store: Store, output: str, rules: ReportRules = ReportRules()
) -> JobResult:
    """Write the `finding_tables` and their key figures, `findings` (the result rows).

    Postings and tags are joined once and reused for all tables.
    """
    market = _market(store, rules, *findings.FIELDS)
    builders = findings.finding_tables(rules)
    target = Snapshot.latest(store.spark, output)
    staged = target.stage(
        {name: build_report(market) for name, build_report in builders.items()}
    )
    tables = {name: files.read(store.spark) for name, files in staged.items()}
    return _publish(store, target, {"findings": findings.key_figures(tables), **staged})


def publish_robustness(
    store: Store, output: str, rules: ReportRules = ReportRules()
) -> JobResult:
    """Write `robustness`: a leave-one-company-out sensitivity analysis of each finding."""
    market = _market(store, rules, *findings.FIELDS)
    sensitivity = robustness.leave_one_company_out(
        market, findings.market_figures(market, rules)
    )
    return _publish(
        store, Snapshot.latest(store.spark, output), {"robustness": sensitivity}
    )


def publish_history(
    store: Store, output: str, config: Config = DEFAULT_CONFIG
) -> JobResult:
    """Write `study_history`: point-in-time flags and findings for every collection day.

    A late-arriving posting affects every day from its collection date onward, and a full replay
    takes one pass. Each run therefore overwrites the whole table, so no day is lost or duplicated.
    """
    history = study_history.replay_findings(
        store.postings(), store.tags(), config.quality, config.reports
    )
    return _publish(
        store, Snapshot.latest(store.spark, output), {"study_history": history}
    )


def publish_comparison(
    store: Store, output: str, as_of: date, custom_config: Config
) -> JobResult:
    """Write `rule_comparison` (the result rows) and the `rule_change_impact` of the custom rules.

    Flags and findings, including domains, are recomputed under both the default and custom rules.
    A value is null if its rule set does not produce that subject. The store is not modified.
    """
    postings = store.postings()

    def compute_figures(config: Config, value_col: str) -> DataFrame:
        flagged = quality.assign_flags(postings, as_of, config.quality)
        rules = config.reports
        market = materialize(
            build_market(flagged, store.tags(), rules).select(*findings.FIELDS)
        )
        figures = findings.market_figures(market, rules).union(
            findings.domain_figures(market, rules)
        )
        return figures.withColumnRenamed("value", value_col)

    baseline = compute_figures(DEFAULT_CONFIG, "value_default")
    custom = compute_figures(custom_config, "value_own")
    tables = {
        "rule_comparison": baseline.join(custom, list(findings.KEY), "full"),
        "rule_change_impact": quality.rule_change_impact(
            postings, as_of, custom_config.quality, custom_config.roles
        ),
    }
    return _publish(store, Snapshot.latest(store.spark, output), tables)


def publish_health(
    store: Store, output: str, rules: ReportRules = ReportRules()
) -> JobResult:
    """Write `health` (the result rows) and `tag_coverage`."""
    columns = (
        "company",
        "salary_min",
        "experience_min",
        "work_mode",
        "is_entry",
        "n_skills",
    )
    market = _market(store, rules, *columns)
    tables = {
        "health": health.health_report(store.postings(), market),
        "tag_coverage": health.tag_coverage(market),
    }
    return _publish(store, Snapshot.latest(store.spark, output), tables)


def publish_dashboard(
    store: Store, output: str, rules: ReportRules = ReportRules()
) -> JobResult:
    """Write the cohort's `postings` (the result rows), their tags and two summary tables."""
    extract = build_market(store.postings(), store.tags(), rules).select(
        *dashboard.EXTRACT_COLUMNS
    )
    target = Snapshot.latest(store.spark, output)
    staged = target.stage({"postings": extract})
    market = staged["postings"].read(store.spark)
    derived = {
        "posting_skills": explode_skills(market, "job_id"),
        "market_kpis": dashboard.market_kpis(market),
        "role_skill_matrix": roles.role_skill_matrix(market),
    }
    return _publish(store, target, staged | derived)


def publish_fetch_list(
    store: Store, output: str, rules: PageRules = PageRules()
) -> JobResult:
    """Write `fetch_list`: the postings whose pages should be downloaded next."""
    candidates = full_text.fetch_candidates(store.postings(), rules)
    return _publish(
        store, Snapshot.latest(store.spark, output), {"fetch_list": candidates}
    )


def audit_integrity(
    store: Store, output: str, dictionary: SkillDictionary
) -> JobResult:
    """Write invalid postings and tags as stored, and violation counts in `integrity` (the result rows)."""
    postings = store.as_stored(POSTINGS)
    tags = store.as_stored(TAGS)
    target = Snapshot.latest(store.spark, output)
    staged = target.stage(
        {
            "offending_postings": integrity.offending_postings(postings),
            "offending_tags": integrity.offending_tags(tags, postings, dictionary),
        }
    )
    invalid_postings, invalid_tags = (
        files.read(store.spark) for files in staged.values()
    )
    counts = integrity.count_violations(
        invalid_postings, postings, integrity.POSTING_CHECKS
    ).union(integrity.count_violations(invalid_tags, tags, integrity.TAG_CHECKS))
    return _publish(store, target, {"integrity": counts, **staged})


def _market(store: Store, rules: ReportRules, *columns: str) -> DataFrame:
    return materialize(
        build_market(store.postings(), store.tags(), rules).select(*columns)
    )


def _publish(store: Store, target: Snapshot, tables: Changes) -> JobResult:
    """Commit the tables, using the first one as the result rows."""
    published = target.commit(replace=tables)
    reports = {name: published.read(name) for name in tables}
    return JobResult(store, next(iter(reports.values())), reports)
