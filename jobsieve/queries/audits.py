"""Data quality audit queries: store health, company names and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.config import DEFAULT_CONFIG, Config
from jobsieve.operators import (
    company_names,
    health,
    integrity,
    near_duplicates,
    reposts,
)
from jobsieve.plans import publish
from jobsieve.queries.inputs import (
    read_cohort,
    read_dictionary,
    read_input,
    read_cohort_with_skills,
    read_postings,
    read_repartitioned,
    create_scratch_store,
)
from jobsieve.sources.schemas import POSTINGS, RUNS, TAGS
from jobsieve.sources.scratch import scratch_folder


def health_check_report(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the store's funnel, field coverage, top companies and role distribution."""
    store = create_scratch_store(spark, data_dir, TAGS)
    return publish.publish_health(store, scratch_folder(spark), config.reports).rows


def dataset_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that are stored, clean and in the reporting cohort."""
    return health.dataset_funnel(read_postings(spark, data_dir))


def field_coverage(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count the cohort postings with a salary, experience, each work mode or any skill."""
    return health.field_coverage(read_cohort_with_skills(spark, data_dir, config))


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tagged and untagged cohort postings, with the mean skill count per tagged posting."""
    return health.tag_coverage(read_cohort_with_skills(spark, data_dir))


def role_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role distribution of all clean postings, including those excluded from reports."""
    return health.role_spread(read_postings(spark, data_dir))


def store_integrity_audit(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Quarantine rows that violate a store invariant and count the violations per check."""
    store = create_scratch_store(spark, data_dir, TAGS)
    dictionary = read_dictionary(spark, data_dir, config)
    return publish.audit_integrity(store, scratch_folder(spark), dictionary).rows


def reconcile_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run log against the stored postings by day and source."""
    runs = read_input(spark, data_dir, RUNS)
    return integrity.reconcile_run_log(runs, read_postings(spark, data_dir))


def company_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the cohort's companies and flag names with leading or trailing whitespace."""
    return company_names.audit_names(read_cohort(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company names in the cohort that differ only in case or whitespace."""
    return company_names.name_variants(read_cohort(spark, data_dir))


def resolve_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve companies that share a normalized name or career site to one canonical employer."""
    return company_names.resolve_employers(read_postings(spark, data_dir))


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 employers by cohort posting count, after merging name variants."""
    employers = resolve_employers(spark, data_dir)
    return company_names.top_employers(read_cohort(spark, data_dir), employers)


def repost_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postings into repost families by matching title and company, or matching text."""
    return reposts.repost_families(read_repartitioned(spark, data_dir, POSTINGS))


def skill_demand_per_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per skill with reposts deduplicated, alongside the raw posting count."""
    families = repost_families(spark, data_dir)
    return reposts.demand_per_opening(
        read_cohort_with_skills(spark, data_dir), families
    )


def near_identical_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of postings with near-duplicate descriptions."""
    return near_duplicates.near_identical_pairs(
        read_repartitioned(spark, data_dir, POSTINGS)
    )


def near_identical_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings with near-duplicate descriptions, returning one row per posting."""
    return near_duplicates.near_identical_groups(
        read_repartitioned(spark, data_dir, POSTINGS)
    )
