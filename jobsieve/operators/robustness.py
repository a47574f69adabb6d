"""Measure each finding's sensitivity to a single company with a leave-one-out jackknife.

Every finding is a ratio of two sums, so a leave-one-out estimate can be derived from the totals and
the excluded company's contributions. Companies with equal contributions have equal estimates and
are grouped together. This avoids recomputing reports or cross joining companies with subjects.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.operators.cohort import is_tagged
from jobsieve.operators.findings import (
    CONCENTRATION,
    ENTRY_BAR,
    KEY,
    ROLE_DEMAND,
    ROLE_PROFILES,
    SKILL_DEMAND,
    TOP_TEN,
)
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ranking import count_by
from jobsieve.sources.scratch import materialize

_TOP_N_COMPANIES = 10


def leave_one_company_out(market: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the market's `key_figures` with `n_companies`, `low`, `high` and `std_error`.

    Companies are grouped by exact name, and null counts as one company. Subjects are held fixed,
    but the top ten companies are reselected for each estimate. An estimate over no postings is 0.
    With only one company, `low`, `high` and `std_error` are null.
    """
    company_sizes = materialize(count_by(market, "company").toDF("company", "size"))
    n_companies, n_postings = company_sizes.agg(
        F.count("*"), coalesce_zero(F.sum("size"))
    ).first()
    top_sizes = (
        company_sizes.select("size").orderBy(F.desc("size")).take(_TOP_N_COMPANIES + 1)
    )
    runner_up_size = sum(size for (size,) in top_sizes[_TOP_N_COMPANIES:])

    metrics = materialize(metrics)
    terms = materialize(
        count_by(
            _terms(market, company_sizes, runner_up_size),
            *KEY,
            "size",
            "part",
            "tagged",
        )
    )
    buckets = terms.unionByName(
        _count_companies_without_terms(metrics, terms, company_sizes), True
    ).fillna(0)

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * F.col("n")).over(Window.partitionBy(*KEY))

    part = F.col("part")
    tagged = F.col("tagged")
    finding = F.col("finding")
    baseline = F.when(
        finding == CONCENTRATION, _TOP_N_COMPANIES * runner_up_size
    ).otherwise(0)
    numerator = baseline + weighted_sum(part) - part
    mean = F.try_divide(numerator, weighted_sum(tagged) - tagged)
    share = percent(numerator, n_postings - buckets.size)
    estimate = coalesce_zero(
        F.when(finding.isin(ENTRY_BAR, ROLE_PROFILES), mean).otherwise(share)
    )
    delta = F.col("without") - F.col("value")
    spread_stats = {
        "low": F.min("without"),
        "high": F.max("without"),
        "std_error": F.sqrt(F.sum("squares") * (n_companies - 1) / F.sum("n")),
    }
    return (
        buckets.join(metrics, list(KEY))
        .withColumn("without", estimate)
        .withColumn(
            "squares",
            F.col("n") * (delta - weighted_sum(delta) / weighted_sum(F.lit(1))) ** 2,
        )
        .groupBy(*KEY, "value")
        .agg(
            F.sum("n").alias("n_companies"),
            *(
                F.when(F.sum("n") > 1, stat).alias(name)
                for name, stat in spread_stats.items()
            ),
        )
    )


def _terms(
    market: DataFrame, company_sizes: DataFrame, runner_up_size: int
) -> DataFrame:
    """Return each company's contribution to a subject's numerator (`part`) and `tagged` count."""

    def build_term(finding: int, subject: Column, contribution: Column) -> Column:
        fields = subject.alias("subject"), contribution.cast("long").alias("part")
        return F.struct(F.lit(finding).alias("finding"), *fields)

    seniority = F.when(F.col("is_entry"), "entry_level").otherwise("rest")
    posting_terms = F.array(
        build_term(ENTRY_BAR, seniority, F.col("n_skills")),
        build_term(ROLE_DEMAND, F.col("role"), F.lit(1)),
        build_term(ROLE_PROFILES, F.col("role"), F.col("n_skills")),
    )
    skill_terms = F.transform(
        "skills", lambda skill: build_term(SKILL_DEMAND, skill, F.lit(1))
    )
    company_totals = (
        market.select(
            "company", "n_skills", F.inline(F.concat(posting_terms, skill_terms))
        )
        .groupBy("company", *KEY)
        .agg(F.sum("part").alias("part"), F.count_if(is_tagged()).alias("tagged"))
    )
    # The runner-up replaces an excluded top company, so the total drops only by their size difference.
    excess_term = build_term(
        CONCENTRATION, F.lit(TOP_TEN), F.col("size") - runner_up_size
    )
    top_companies = company_sizes.filter(F.col("size") > runner_up_size).select(
        "*", F.inline(F.array(excess_term))
    )
    return lookup_join(
        materialize(company_totals), company_sizes, ["company"]
    ).unionByName(top_companies, True)


def _count_companies_without_terms(
    metrics: DataFrame, terms: DataFrame, company_sizes: DataFrame
) -> DataFrame:
    """Return the number `n` of non-contributing companies per subject and company `size`.

    P postings yield fewer than sqrt(2P) distinct company sizes, so the histogram stays small.
    """
    histogram = (
        count_by(company_sizes, "size")
        .agg(F.collect_list(F.struct("size", "n")))
        .scalar()
    )
    return (
        metrics.withColumn("histogram", histogram)
        .select(*KEY, F.inline("histogram"))
        .union(terms.select(*KEY, "size", -F.col("n")))
        .groupBy(*KEY, "size")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > 0)
    )
