"""Builds the tables for the market dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.operators.cohort import is_tagged, skill_counts

# Wildcard filter value that matches all rows.
ALL = "(all)"

FILTERS = ("role", "work_mode", "source")

EXTRACT_COLUMNS = (
    "job_id",
    "title",
    "role",
    "company",
    "work_mode",
    "date_scraped",
    "is_entry",
    "skills",
    "n_skills",
)


def market_kpis(market: DataFrame) -> DataFrame:
    """Return the overall market KPIs as a single row."""
    has_skill = F.isnotnull("skill")
    tag_metrics = skill_counts(market).agg(
        F.struct(
            F.count("skill").alias("n_skills"),
            F.sum(F.when(has_skill, F.col("n"))).alias("n_tags"),
            coalesce_zero(F.sum(F.when(~has_skill, F.col("n")))).alias("n_untagged"),
        )
    )
    metrics = market.agg(
        F.count("*").alias("n_postings"),
        F.count_distinct("company").alias("n_companies"),
        F.count_if("is_entry").alias("n_entry"),
    )
    n_tagged = F.col("n_postings") - F.col("tags.n_untagged")
    return metrics.withColumn("tags", tag_metrics.scalar()).select(
        "n_postings",
        n_tagged.alias("n_tagged"),
        "n_companies",
        "tags.n_skills",
        F.try_divide("tags.n_tags", n_tagged).alias("avg_skills"),
        "n_entry",
        percent("n_entry", "n_postings").alias("pct_entry"),
    )


def kpis_by_slice(market: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of `FILTERS` values that matches at least one posting.

    Distinct company counts are not additive across slices, so a dashboard cannot derive them.
    Postings are pre-aggregated and repartitioned by company, then exploded into slices within
    each partition; `cube` would shuffle all the expanded rows.
    """
    count_exprs = {
        "n_postings": F.count("*"),
        "n_entry": F.count_if("is_entry"),
        "n_tagged": F.count_if(is_tagged()),
        "n_tags": F.sum("n_skills"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    cells = (
        market.fillna("unknown", ["work_mode"])
        .groupBy(*FILTERS, "company")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .repartition("company")
    )
    for name in FILTERS:
        cells = cells.withColumn(
            name, F.explode(F.array_distinct(F.array(name, F.lit(ALL))))
        )
    companies = cells.groupBy(*FILTERS, "company").agg(*sum_exprs)
    metrics = companies.groupBy(*FILTERS).agg(
        *sum_exprs, F.count("company").alias("n_companies")
    )
    avg_skills = F.try_divide("n_tags", "n_tagged").alias("avg_skills")
    return metrics.select(*FILTERS, "n_postings", "n_entry", "n_companies", avg_skills)
