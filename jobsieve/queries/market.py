"""Job market queries on the cohort (clean postings with an analyst role) and its stored tags."""

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from jobsieve.config import DEFAULT_CONFIG, Config, load_config
from jobsieve.operators import (
    dashboard,
    employers,
    entry_effect,
    entry_level,
    feed,
    pay,
    roles,
    sketches,
    skill_bundles,
    skill_demand,
)
from jobsieve.operators.tagging import explode_skills
from jobsieve.plans import publish
from jobsieve.queries.inputs import (
    DEFAULT_DATE,
    read_cohort,
    read_dictionary,
    read_cohort_with_skills,
    read_cohort_with_selected_skills,
    read_postings,
    create_scratch_store,
)
from jobsieve.sources.landed import read_table
from jobsieve.sources.schemas import TAGS
from jobsieve.sources.scratch import scratch_folder


def findings_report(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the tables for all five findings and return their key metrics."""
    store = create_scratch_store(spark, data_dir, TAGS)
    return publish.publish_findings(store, scratch_folder(spark), config.reports).rows


def findings_robustness(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each finding's range and standard error with a leave-one-company-out jackknife."""
    store = create_scratch_store(spark, data_dir, TAGS)
    return publish.publish_robustness(store, scratch_folder(spark), config.reports).rows


def replay_study_history(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Recompute point-in-time quality flags and findings for each collection date."""
    store = create_scratch_store(spark, data_dir, TAGS)
    return publish.publish_history(store, scratch_folder(spark), config).rows


def compare_rule_sets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_DATE,
    config: Config | None = None,
) -> DataFrame:
    """Compare each finding under the default rules and a custom rule set."""
    custom_config = config or load_config(
        resources.files(__package__) / "stricter_rules.toml"
    )
    store = create_scratch_store(spark, data_dir, TAGS)
    return publish.publish_comparison(
        store, scratch_folder(spark), as_of, custom_config
    ).rows


def dashboard_extract(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the dashboard tables and return the exported postings."""
    store = create_scratch_store(spark, data_dir, TAGS)
    return publish.publish_dashboard(store, scratch_folder(spark), config.reports).rows


def market_kpis(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the market KPIs: posting, company and skill counts and the entry-level share."""
    return dashboard.market_kpis(read_cohort_with_skills(spark, data_dir, config))


def dashboard_slices(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute KPIs for every combination of the role, work mode and source filters."""
    return dashboard.kpis_by_slice(read_cohort_with_skills(spark, data_dir, config))


def cohort_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting and skill, with role and company as dimensions."""
    return explode_skills(
        read_cohort_with_skills(spark, data_dir), "job_id", "role", "company"
    )


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 skills by posting count."""
    return skill_demand.top_skills(read_cohort_with_skills(spark, data_dir))


def raw_feed_top_skills(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_DATE,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Clean and tag the raw feed, then return its top 15 skills by posting count."""
    api_results = read_table(spark, data_dir, "api_results")
    cohort = feed.market_from_feed(
        api_results, read_dictionary(spark, data_dir, config), as_of
    )
    return skill_demand.top_skills(cohort)


def domain_demand(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute how often postings require knowledge of each industry domain."""
    domains = config.reports.domains
    return skill_demand.domain_demand(
        read_cohort_with_selected_skills(spark, data_dir, *domains), domains
    )


def top_skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 skill pairs by co-occurrence count."""
    return skill_demand.top_skill_pairs(read_cohort_with_skills(spark, data_dir))


def skill_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each skill pair: observed over expected co-occurrence."""
    return skill_demand.skill_pair_lift(read_cohort_with_skills(spark, data_dir))


def skill_combination(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count postings requiring all of the top 3 skills, and those requiring the configured set."""
    configured_skills = config.reports.watched_combination
    return skill_demand.skill_combination(
        read_cohort_with_skills(spark, data_dir), named=configured_skills
    )


def weekly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of postings that require each skill."""
    return skill_demand.weekly_trend(read_cohort_with_skills(spark, data_dir))


def frequent_skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of skills with at least 1% support among postings."""
    return skill_bundles.frequent_bundles(read_cohort_with_skills(spark, data_dir))


def skill_learning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 10 skills to learn, maximizing fully covered postings at each step."""
    return skill_bundles.learning_path(read_cohort_with_skills(spark, data_dir))


def entry_level_skill_bar(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the skill counts of entry-level postings with the rest of the cohort."""
    cohort = read_cohort_with_skills(spark, data_dir, config)
    return entry_level.skill_bar(cohort, config.reports.high_bar_skills)


def explain_skill_bar(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate an entry-level title's effect on skill count, controlling for role and company."""
    return entry_effect.estimate_entry_effect(
        read_cohort_with_skills(spark, data_dir, config)
    )


def top_entry_postings(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top 5 entry-level postings by skill count."""
    return entry_level.most_demanding(read_cohort_with_skills(spark, data_dir, config))


def entry_skill_gap(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each skill's frequency in entry-level and other postings, per role."""
    return entry_level.skill_gap(read_cohort_with_skills(spark, data_dir, config))


def entry_label_mismatch(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count entry-level postings with high experience or skill requirements, per company."""
    cohort = read_cohort_with_skills(spark, data_dir, config)
    return entry_level.label_mismatch(cohort, high_bar=config.reports.high_bar_skills)


def role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings for each role."""
    return roles.role_demand(read_cohort(spark, data_dir))


def skill_rate_by_role(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the per-role share of postings with the first configured domain (BFSI by default)."""
    skill = config.reports.domains[0]
    return roles.skill_rate_by_role(
        read_cohort_with_selected_skills(spark, data_dir, skill), skill
    )


def role_profile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the mean skill count and top skill for each role that meets `min_role_postings`."""
    return roles.role_profile(
        read_cohort_with_skills(spark, data_dir), config.reports.min_role_postings
    )


def top_skills_by_role(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top 5 skills for each role that meets `min_role_postings`."""
    cohort = read_cohort_with_skills(spark, data_dir)
    return roles.top_skills_by_role(
        cohort, min_postings=config.reports.min_role_postings
    )


def role_skill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting counts and shares by role and skill."""
    return roles.role_skill_matrix(read_cohort_with_skills(spark, data_dir))


def role_similarity(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute pairwise cosine similarity and the widest skill gap for roles with enough postings."""
    return roles.role_similarity(
        read_cohort_with_skills(spark, data_dir), config.reports.min_role_postings
    )


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 companies by posting count."""
    return employers.top_companies(read_cohort(spark, data_dir))


def company_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hiring concentration as the top 10 companies' share of postings."""
    return employers.company_concentration(read_cohort(spark, data_dir))


def company_skill_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by mean skill count per tagged posting."""
    return employers.company_skill_bar(read_cohort_with_skills(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median disclosed salary with and without each skill, per role."""
    return pay.skill_premium(read_cohort_with_skills(spark, data_dir))


def approx_salary_quantiles(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute approximate salary quantiles per role for entry-level and other postings."""
    return pay.salary_bands(read_cohort(spark, data_dir, config))


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies per skill, to distinguish broad from single-employer demand."""
    return sketches.employers_per_skill(read_cohort_with_skills(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent titles in all stored postings, to tune keywords and role rules."""
    return sketches.frequent_titles(read_postings(spark, data_dir))
