"""Machine learning queries on the stored postings that complement the rule-based ones."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.config import DEFAULT_CONFIG, Config
from jobsieve.learning import (
    classifiers,
    dictionary_terms,
    ecosystems,
    hidden_skills,
    salary,
)
from jobsieve.queries.inputs import (
    read_dictionary,
    read_cohort_with_skills,
    read_repartitioned,
)
from jobsieve.sources.schemas import POSTINGS


def learn_skill_ecosystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tagged postings into five groups by their skills."""
    return ecosystems.cluster_skill_ecosystems(read_cohort_with_skills(spark, data_dir))


def learn_role_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's role from its description, as titles can be vague or misleading."""
    return classifiers.predict_roles(read_repartitioned(spark, data_dir, POSTINGS))


def learn_spam_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each posting by its similarity to those flagged as spam."""
    return classifiers.score_spam(read_repartitioned(spark, data_dir, POSTINGS))


def learn_undisclosed_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum salary of every posting in the cohort."""
    return salary.estimate_salaries(read_cohort_with_skills(spark, data_dir))


def learn_hidden_skills(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the skill most likely to be missing from each clean posting's snippet."""
    postings = read_repartitioned(spark, data_dir, POSTINGS)
    return hidden_skills.predict_hidden_skills(
        postings, read_dictionary(spark, data_dir, config)
    )


def suggest_dictionary_terms(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Suggest new dictionary terms: tools and spellings that co-occur with known skills."""
    postings = read_repartitioned(spark, data_dir, POSTINGS)
    return dictionary_terms.suggest_terms(
        postings, read_dictionary(spark, data_dir, config)
    )
