"""Read query inputs from a data directory by table name.

If the directory is a store, postings, tags and the run log come from its latest snapshot.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobsieve.config import DEFAULT_CONFIG, Config
from jobsieve.functions.skills import SkillDictionary
from jobsieve.operators.cohort import select_cohort, with_skills
from jobsieve.plans.setup import adopt_tables
from jobsieve.sources.dictionary import load_dictionary
from jobsieve.sources.files import HadoopPath
from jobsieve.sources.landed import read_table, spread, table_path
from jobsieve.sources.schemas import POSTINGS, TAGS
from jobsieve.sources.scratch import scratch_folder
from jobsieve.sources.snapshots import Snapshot
from jobsieve.sources.store import Store

# Default as-of date for the queries.
DEFAULT_DATE = date(2024, 3, 1)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    store = Store(Snapshot.latest(spark, data_dir))
    return store.table(table) if table in store else read_table(spark, data_dir, table)


def read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, repartitioning as needed to parallelize text parsing or matching."""
    store = Store(Snapshot.latest(spark, data_dir))
    if table in store:
        return store.table(table, spread=True)
    return spread(read_table(spark, data_dir, table))


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, POSTINGS)


def read_cohort(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    return select_cohort(read_postings(spark, data_dir), config.reports)


def read_cohort_with_skills(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    return with_skills(
        read_cohort(spark, data_dir, config), read_input(spark, data_dir, TAGS)
    )


def read_cohort_with_selected_skills(
    spark: SparkSession, data_dir: str, *skills: str
) -> DataFrame:
    """Read the full cohort with only the given skills, pushing the tag filter down to the scan."""
    tags = read_input(spark, data_dir, TAGS)
    return with_skills(
        read_cohort(spark, data_dir), tags.filter(tags.skill.isin(*skills))
    )


def read_dictionary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> SkillDictionary:
    """Return the config's custom dictionary, falling back to `skill_patterns`, then the default."""
    patterns_path = HadoopPath(spark, table_path(data_dir, "skill_patterns"))
    if config.dictionary != DEFAULT_CONFIG.dictionary or not patterns_path.exists():
        return config.dictionary
    return load_dictionary(read_table(spark, data_dir, "skill_patterns"))


def create_scratch_store(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> Store:
    """Create a scratch store initialized with the postings and `extra_tables` in `data_dir`."""
    snapshot = Snapshot.latest(spark, data_dir)
    if snapshot.tables:
        return Store(snapshot.branch(scratch_folder(spark)))
    paths = {name: table_path(data_dir, name) for name in (POSTINGS, *extra_tables)}
    return adopt_tables(spark, scratch_folder(spark), paths)
