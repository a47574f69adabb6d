"""Salary statistics for postings that disclose a plausible minimum salary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero
from jobsieve.functions.salary import is_plausible_salary
from jobsieve.operators.cohort import skill_counts
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.scratch import materialize

_SIDES = ("with", "without")

# Counts accumulate across salary bands, then within each, so no task sorts all salaries of a role.
_BANDS_PER_LAKH = 100


def salary_bands(
    cohort: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90),
    accuracy: int = 2000,
) -> DataFrame:
    """Return salary percentiles per role and `is_entry`; relative rank error is 1 / `accuracy`."""
    fractions = [pct / 100 for pct in percentiles]
    group_stats = (
        cohort.filter(is_plausible_salary(F.col("salary_min")))
        .groupBy("role", "is_entry")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("salary_min", fractions, accuracy).alias("p"),
        )
    )
    percentile_cols = {f"p{pct}": F.col("p")[i] for i, pct in enumerate(percentiles)}
    return group_stats.withColumns(percentile_cols).drop("p")


def skill_premium(market: DataFrame) -> DataFrame:
    """Return each role's exact median salary with and without each skill, and their `ratio`.

    Medians are derived from cumulative posting counts per salary. Counts without a skill are the
    role's counts minus the skill's, which avoids a cross join of postings and skills.
    """
    salaried = market.filter(is_plausible_salary(F.col("salary_min")))
    entry = F.when(F.isnotnull("skill"), F.struct("skill", "n"))
    salary_counts = materialize(
        skill_counts(salaried, "role", "salary_min")
        .groupBy("role", "salary_min")
        .agg(
            F.max("n_group").alias("n"),
            F.map_from_entries(F.collect_list(entry)).alias("counts"),
        )
    )
    role_skills = (
        salary_counts.select("role", F.explode(F.map_keys("counts")).alias("skill"))
        .groupBy("role")
        .agg(F.collect_set("skill").alias("skills"))
    )
    histogram = (
        lookup_join(salary_counts, role_skills, ["role"])
        .withColumn("skill", F.explode("skills"))
        .withColumn("with", coalesce_zero(F.try_element_at("counts", "skill")))
        .select(
            "role",
            "skill",
            "salary_min",
            "with",
            (F.col("n") - F.col("with")).alias("without"),
        )
    )
    medians = (
        _with_band_counts(histogram)
        .withColumns({f"middle_{side}": _median_candidate(side) for side in _SIDES})
        .groupBy("role", "skill")
        .agg(
            *(F.sum(side).alias(f"n_{side}") for side in _SIDES),
            *(F.avg(f"middle_{side}").alias(f"median_{side}") for side in _SIDES),
        )
    )
    return medians.withColumn("ratio", F.try_divide("median_with", "median_without"))


def _with_band_counts(histogram: DataFrame) -> DataFrame:
    """Add each salary's `band` and, per side, the posting counts below that band and in total."""
    band_key = ["role", "skill", "band"]
    window = Window.partitionBy("role", "skill")
    histogram = histogram.withColumn(
        "band", F.floor(F.col("salary_min") * _BANDS_PER_LAKH)
    )
    bands = histogram.groupBy(band_key).agg(
        *(F.sum(side).alias(side) for side in _SIDES)
    )
    for side in _SIDES:
        n_below = F.sum(side).over(window.orderBy("band")) - F.col(side)
        total = F.sum(side).over(window)
        bands = bands.withColumns({f"below_{side}": n_below, f"all_{side}": total})
    return histogram.join(bands.drop(*_SIDES), band_key)


def _median_candidate(side: str) -> Column:
    """Return the salary if at most half the postings lie on either side. One or two qualify."""
    band_window = Window.partitionBy("role", "skill", "band").orderBy("salary_min")
    cumulative = F.col(f"below_{side}") + F.sum(side).over(band_window)
    total = F.col(f"all_{side}")
    is_median = (2 * (cumulative - F.col(side)) <= total) & (2 * cumulative >= total)
    return F.when((F.col(side) > 0) & is_median, F.col("salary_min"))
