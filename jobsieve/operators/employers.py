"""Hiring metrics by company. Names are matched exactly, and nulls form a single group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.operators.cohort import is_tagged
from jobsieve.operators.ranking import count_by, row_count, top_k


def top_companies(cohort: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` companies by posting count, with their share of the cohort."""
    top_counts = top_k(count_by(cohort, "company"), k, F.desc("n"), "company")
    return top_counts.withColumn("pct", percent("n", row_count(cohort)))


def company_concentration(
    cohort: DataFrame, k: int = 10, high_pct: int = 30
) -> DataFrame:
    """Return one row with postings per company and whether the top `k` share exceeds `high_pct`."""
    company_counts = count_by(cohort, "company")
    n_top = (
        company_counts.orderBy(F.desc("n"))
        .limit(k)
        .agg(coalesce_zero(F.sum("n")))
        .scalar()
    )
    totals = company_counts.agg(
        coalesce_zero(F.sum("n")).alias("n_postings"),
        F.count("company").alias("n_companies"),
    )
    is_concentrated = F.col("n_top") * 100 > F.col("n_postings") * high_pct
    label = F.when(is_concentrated, "Highly concentrated").when(
        F.col("n_postings") > 0, "Broad-based"
    )
    return totals.withColumns(
        {"per_company": F.try_divide("n_postings", "n_companies"), "n_top": n_top}
    ).withColumns({"pct_top": percent("n_top", "n_postings"), "label": label})


def company_skill_bar(market: DataFrame, k: int = 10, min_tagged: int = 3) -> DataFrame:
    """Return the top `k` companies by mean skill count, requiring `min_tagged` tagged postings."""
    companies = (
        market.filter(is_tagged())
        .groupBy("company")
        .agg(F.count("*").alias("n_tagged"), F.avg("n_skills").alias("avg_skills"))
    )
    return top_k(
        companies.filter(F.col("n_tagged") >= min_tagged),
        k,
        F.desc("avg_skills"),
        "company",
    )
