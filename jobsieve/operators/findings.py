"""Builds the report tables and key metrics for the study's findings."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.operators import employers, entry_level, roles, skill_demand
from jobsieve.rules import ReportRules

ENTRY_BAR, SKILL_DEMAND, ROLE_DEMAND, CONCENTRATION, ROLE_PROFILES, DOMAIN_DEMAND = (
    range(1, 7)
)

KEY = ("finding", "subject")
TOP_TEN = "top_ten_companies"

# Market columns required to compute the findings.
FIELDS = ("job_id", "title", "role", "company", "is_entry", "skills", "n_skills")


def finding_tables(
    rules: ReportRules = ReportRules(),
) -> dict[str, Callable[..., DataFrame]]:
    """Map each table of the five findings to a function that builds it from the market."""
    role_kwargs = {"min_postings": rules.min_role_postings}
    tracked_skills = rules.watched_combination
    return {
        "entry_level_skill_bar": partial(
            entry_level.skill_bar, high_bar=rules.high_bar_skills
        ),
        "top_entry_postings": entry_level.most_demanding,
        "top_skills": skill_demand.top_skills,
        "top_skill_pairs": skill_demand.top_skill_pairs,
        "skill_combination": partial(
            skill_demand.skill_combination, named=tracked_skills
        ),
        "role_demand": roles.role_demand,
        "domain_demand": partial(skill_demand.domain_demand, domains=rules.domains),
        "skill_rate_by_role": partial(roles.skill_rate_by_role, skill=rules.domains[0]),
        "company_concentration": employers.company_concentration,
        "top_companies": employers.top_companies,
        "company_skill_bar": employers.company_skill_bar,
        "role_profile": partial(roles.role_profile, **role_kwargs),
        "top_skills_by_role": partial(roles.top_skills_by_role, **role_kwargs),
    }


def key_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Extract one `value` per `finding` and `subject` from the results of `finding_tables`."""
    means = tables["entry_level_skill_bar"].select("avg_entry", "avg_rest")
    means = means.toDF("entry_level", "rest").unpivot([], None, "group", "mean")
    return (
        _to_figure_rows(ENTRY_BAR, means, "group", "mean")
        .union(_to_figure_rows(SKILL_DEMAND, tables["top_skills"], "skill", "pct"))
        .union(_to_figure_rows(ROLE_DEMAND, tables["role_demand"], "role", "pct"))
        .union(
            _to_figure_rows(
                CONCENTRATION,
                tables["company_concentration"],
                F.lit(TOP_TEN),
                "pct_top",
            )
        )
        .union(
            _to_figure_rows(ROLE_PROFILES, tables["role_profile"], "role", "avg_skills")
        )
        .filter(F.isnotnull("value"))
    )


def market_figures(market: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """Compute `key_figures` directly from a materialized market."""
    return key_figures(
        {name: report(market) for name, report in finding_tables(rules).items()}
    )


def domain_figures(market: DataFrame, rules: ReportRules = ReportRules()) -> DataFrame:
    """Compute the demand for each domain, using the `key_figures` schema."""
    demand = skill_demand.domain_demand(market, rules.domains)
    return _to_figure_rows(DOMAIN_DEMAND, demand, "skill", "pct")


def _to_figure_rows(
    finding: int, df: DataFrame, subject: Column | str, value_col: str
) -> DataFrame:
    return df.select(F.lit(finding), subject, value_col).toDF(*KEY, "value")
