"""Load skill dictionaries from a pattern table or the built-in defaults."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobsieve.functions.skills import SkillDictionary, SkillPattern

# Every task holds the dictionary in memory; a larger table is most likely the wrong input.
MAX_PATTERNS = 100_000

# The standard analyst skills and the regex patterns that match them in lowercase text.
STANDARD_SKILLS = {
    "SQL": (r"\bsql\b", "structured query language"),
    "MySQL": (r"\bmysql\b",),
    "PostgreSQL": ("postgresql", "postgres"),
    "SQLite": ("sqlite",),
    "Snowflake": ("snowflake",),
    "SQL Server": ("sql server", "ms sql", "mssql", "microsoft sql"),
    "Oracle DB": ("oracle db", "oracle database", r"\boracle\b"),
    "NoSQL": ("nosql", "mongodb", r"\bmongo\b"),
    "Power BI": ("power bi", "powerbi"),
    "Tableau": (r"\btableau\b",),
    "Looker": (r"\blooker\b",),
    "QlikView": ("qlikview", "qlik sense", r"\bqlik\b"),
    "DAX": (r"\bdax\b",),
    "MIS Reporting": ("mis reporting", "mis reports", r"\bmis\b"),
    "Advanced Excel": (
        "advanced excel",
        "ms excel",
        "microsoft excel",
        r"\bexcel\b",
        "pivot table",
        "vlookup",
        "hlookup",
        "sumifs",
        "index match",
    ),
    "Python": (r"\bpython\b",),
    "Pandas": (r"\bpandas\b",),
    "NumPy": (r"\bnumpy\b",),
    "Matplotlib": ("matplotlib", "seaborn"),
    "Scikit-learn": ("scikit.learn", "sklearn"),
    "AWS": (r"\baws\b", "amazon web services", "s3", "redshift"),
    "Azure": (r"\bazure\b", "azure synapse", "azure data factory"),
    "GCP": (r"\bgcp\b", "google cloud", "bigquery"),
    "ETL": (r"\betl\b", "data pipeline", "data ingestion", "data transformation"),
    "Airflow": (r"\bairflow\b", "apache airflow"),
    "Spark": (r"\bspark\b", "apache spark", "pyspark"),
    "Statistics": (
        "statistics",
        "statistical analysis",
        "hypothesis testing",
        "regression",
        r"\banova\b",
    ),
    "Machine Learning": (
        "machine learning",
        r"\bml\b",
        "predictive model",
        "random forest",
        "decision tree",
        "xgboost",
    ),
    "Data Storytelling": (
        "data storytelling",
        "data narrative",
        "insight communication",
    ),
    "Dashboard Development": (
        "build.*dashboard",
        "develop.*dashboard",
        "design.*dashboard",
        "reporting dashboard",
        "interactive dashboard",
    ),
    "KPI Tracking": (
        r"\bkpi\b",
        "key performance indicator",
        "metrics tracking",
        "performance metrics",
    ),
    "Requirement Gathering": (
        "requirement gathering",
        "requirements gathering",
        "business requirement document",
        r"\bbrd\b",
    ),
    "Finance Domain": (
        "finance domain",
        "financial analysis",
        "p&l",
        "revenue analysis",
        r"\bfmcg\b",
    ),
    "BFSI Domain": ("banking", r"\bbfsi\b", "insurance", "nbfc", "financial services"),
    "Supply Chain": ("supply chain", "logistics", "inventory"),
    "HR Analytics": ("hr analytics", "workforce analytics", "people analytics"),
    "R": (r"\br programming\b", r"\br language\b", r"\brstudio\b"),
    "Google Sheets": ("google sheets", "google spreadsheet"),
    "JIRA": (r"\bjira\b",),
    "Alteryx": (r"\balteryx\b",),
}


def standard_dictionary() -> SkillDictionary:
    return SkillDictionary.of(STANDARD_SKILLS)


def load_dictionary(skill_patterns: DataFrame) -> SkillDictionary:
    """Load a dictionary from a `skill_patterns` table, ordered by `skill_seq`, then skill name."""
    sorted_df = skill_patterns.orderBy("skill_seq", "skill", "pattern_id")
    rows = sorted_df.select("pattern_id", "skill", "pattern").take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"a skill dictionary can hold at most {MAX_PATTERNS} patterns")
    return SkillDictionary(tuple(SkillPattern(*row) for row in rows))


def dictionary_table(spark: SparkSession, dictionary: SkillDictionary) -> DataFrame:
    """Convert the dictionary to a DataFrame of `pattern_id`, `skill` and `pattern`."""
    schema = pa.schema(
        {"pattern_id": pa.int64(), "skill": pa.string(), "pattern": pa.string()}
    )
    rows = [vars(pattern) for pattern in dictionary.patterns]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
