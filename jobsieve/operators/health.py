"""Data quality metrics for the store: usable posting counts and field coverage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.operators.cohort import in_cohort, is_clean, is_tagged, mean_skills
from jobsieve.operators.employers import top_companies
from jobsieve.operators.ranking import breakdown
from jobsieve.rules import NOT_ANALYST, ONSITE, WORK_MODES


def dataset_funnel(postings: DataFrame) -> DataFrame:
    """Return the 'all', 'clean' and 'cohort' stages with `n` and `pct` of the previous stage."""
    counts = postings.agg(
        F.count("*").alias("all"),
        F.count_if(is_clean()).alias("clean"),
        F.count_if(in_cohort()).alias("cohort"),
    )
    return counts.select(
        _unpivot_counts({"all": "all", "clean": "all", "cohort": "clean"})
    )


def field_coverage(market: DataFrame) -> DataFrame:
    """Count postings with a salary, experience, each work mode, tags or an entry-level title."""
    modes = (*(mode.name for mode in WORK_MODES), ONSITE)
    checks = {
        "salary": F.isnotnull("salary_min"),
        "experience": F.isnotnull("experience_min"),
        **{mode: F.col("work_mode") == mode for mode in modes},
        "tagged": is_tagged(),
        "untagged": ~is_tagged(),
        "entry_level": F.col("is_entry"),
    }
    counts = market.agg(
        F.count("*").alias("all"),
        *(F.count_if(cond).alias(name) for name, cond in checks.items()),
    )
    return counts.select(_unpivot_counts(dict.fromkeys(checks, "all"))).withColumn(
        "pct", coalesce_zero("pct")
    )


def tag_coverage(market: DataFrame) -> DataFrame:
    """Return one row with tagged and untagged counts, mean skills and the number of companies."""
    counts = market.agg(
        F.count("*").alias("n_postings"),
        F.count_distinct("company").alias("n_companies"),
        F.count_if(is_tagged()).alias("n_tagged"),
        F.count_if(~is_tagged()).alias("n_untagged"),
        mean_skills().alias("avg_skills"),
    )
    return counts.withColumns(
        {
            f"pct_{kind}": percent(f"n_{kind}", "n_postings")
            for kind in ("tagged", "untagged")
        }
    )


def role_spread(postings: DataFrame) -> DataFrame:
    """Return the role distribution of clean postings; `is_excluded` flags non-cohort roles."""
    roles = postings.filter(is_clean()).select(F.col("title_normalized").alias("role"))
    is_excluded = F.isnull("role") | (F.col("role") == NOT_ANALYST)
    return breakdown(roles, "role").withColumn("is_excluded", is_excluded)


def health_report(
    postings: DataFrame, market: DataFrame, n_companies: int = 10
) -> DataFrame:
    """Combine funnel, coverage, top companies and roles as `section`, `item`, `n`, `pct` rows."""

    def build_section(name: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"), F.col(item_col).alias("item"), "n", "pct"
        )

    return (
        build_section("overall", dataset_funnel(postings), "item")
        .union(build_section("coverage", field_coverage(market), "item"))
        .union(build_section("company", top_companies(market, n_companies), "company"))
        .union(build_section("role", role_spread(postings), "role"))
    )


def _unpivot_counts(denominators: Mapping[str, str]) -> Column:
    """Unpivot count columns into rows, each with its percentage of a denominator column."""
    items = (
        F.struct(
            F.lit(name).alias("item"),
            F.col(name).alias("n"),
            percent(name, total).alias("pct"),
        )
        for name, total in denominators.items()
    )
    return F.inline(F.array(*items))
