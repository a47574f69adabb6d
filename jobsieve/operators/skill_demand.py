"""Skill demand metrics for a market: frequency, co-occurrence and weekly trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.operators.cohort import skill_counts, skill_sets
from jobsieve.operators.ranking import with_rank, row_count, top_k
from jobsieve.operators.tagging import explode_skills
from jobsieve.rules import DOMAINS, TRACKED_SKILL_COMBINATION


def skill_shares(market: DataFrame) -> DataFrame:
    """Return each `skill` with its posting count `n` and `pct` of the market."""
    counts = skill_counts(market).filter(F.isnotnull("skill"))
    return counts.select("skill", "n", percent("n", "n_group").alias("pct"))


def top_skills(market: DataFrame, k: int = 15) -> DataFrame:
    """Return `skill_shares` for the `k` most frequent skills, with their `rank`."""
    return top_k(skill_shares(market), k, F.desc("n"), "skill")


def domain_demand(market: DataFrame, domains: Sequence[str] = DOMAINS) -> DataFrame:
    """Return `skill_shares` for the industry domain skills, with their `rank`."""
    shares = skill_shares(market).filter(F.col("skill").isin(*domains))
    return with_rank(shares, F.desc("n"), "skill")


def skill_pairs(market: DataFrame) -> DataFrame:
    """Return each co-occurring skill pair (`skill_a` before `skill_b`) with `n` and `pct`.

    Pairs are generated within each distinct skill set, whose size is bounded by the skill
    dictionary. This avoids a self-join on postings.
    """
    exploded = skill_sets(market).select(
        "*", F.posexplode_outer("skills").alias("place", "skill_a")
    )
    remaining_skills = F.slice("skills", F.col("place") + 2, F.size("skills"))
    pairs = exploded.select(
        "skill_a", F.explode(remaining_skills).alias("skill_b"), "n"
    )
    counts = pairs.groupBy("skill_a", "skill_b").agg(F.sum("n").alias("n"))
    return counts.withColumn("pct", percent("n", row_count(market)))


def top_skill_pairs(market: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent `skill_pairs`, with their `rank`."""
    return top_k(skill_pairs(market), k, F.desc("n"), "skill_a", "skill_b")


def skill_pair_lift(market: DataFrame) -> DataFrame:
    """Return each pair's conditional shares and `lift`, which is 1 for independent skills."""
    skill_totals = _postings_per_skill(skill_sets(market))
    pairs = (
        skill_pairs(market)
        .join(skill_totals.toDF("skill_a", "n_a"), "skill_a")
        .join(skill_totals.toDF("skill_b", "n_b"), "skill_b")
    )
    expected_count = F.col("n_a").cast("double") * F.col("n_b") / row_count(market)
    return pairs.select(
        "skill_a",
        "skill_b",
        "n",
        "n_a",
        "n_b",
        "pct",
        percent("n", "n_a").alias("pct_b_given_a"),
        percent("n", "n_b").alias("pct_a_given_b"),
        (F.col("n") / expected_count).alias("lift"),
    )


def skill_combination(
    market: DataFrame, k: int = 3, named: Sequence[str] = TRACKED_SKILL_COMBINATION
) -> DataFrame:
    """Count the postings that require all top `k` skills, and those that require all of `named`."""
    distinct_sets = skill_sets(market)
    most_frequent = (
        _postings_per_skill(distinct_sets).orderBy(F.desc("n"), "skill").limit(k)
    )
    combinations = {
        "top": most_frequent.agg(F.sort_array(F.collect_list("skill"))).scalar(),
        "named": F.lit(sorted(named)),
    }

    def count_matches(basis: str) -> Column:
        has_all_skills = F.size(F.array_except(basis, "skills")) == 0
        return coalesce_zero(F.sum(F.when(has_all_skills, F.col("n")))).alias(basis)

    def build_row(basis: str) -> Column:
        return F.struct(
            F.lit(basis).alias("basis"),
            combinations[basis].alias("skills"),
            F.col(basis).alias("n"),
            percent(basis, "n_market").alias("pct"),
        )

    counts = distinct_sets.withColumns(combinations).agg(
        F.sum("n").alias("n_market"), *map(count_matches, combinations)
    )
    summary = counts.select(F.array(*map(build_row, combinations)).alias("rows"))
    return summary.select(F.inline_outer("rows")).filter(F.size("skills") > 0)


def weekly_trend(market: DataFrame) -> DataFrame:
    """Return each skill's weekly, prior-week and rolling four-week share, for weeks with postings."""
    with_week = market.withColumn(
        "week", F.date_sub("date_scraped", F.weekday("date_scraped"))
    )
    counts = skill_counts(with_week, "week")
    map_entry = F.when(F.isnotnull("skill"), F.struct("skill", "n"))
    weeks = counts.groupBy("week").agg(
        F.max("n_group").alias("n_week"),
        F.map_from_entries(F.collect_list(map_entry)).alias("counts"),
    )
    # With only one row per week left, collect the skills across all weeks to zero-fill the gaps.
    skill_arrays = F.collect_set(F.map_keys("counts")).over(Window.partitionBy())
    weekly_shares = (
        weeks.withColumn("skills", F.array_distinct(F.flatten(skill_arrays)))
        .withColumn("skill", F.explode("skills"))
        .select(
            "week",
            "skill",
            coalesce_zero(F.try_element_at("counts", "skill")).alias("n"),
            "n_week",
        )
        .withColumn("pct", percent("n", "n_week"))
    )
    skill_window = Window.partitionBy("skill").orderBy(F.unix_date("week"))
    prev_week_window = skill_window.rangeBetween(-7, -7)
    rolling_window = skill_window.rangeBetween(-21, 0)
    return weekly_shares.withColumns(
        {
            "prev_pct": F.max("pct").over(prev_week_window),
            "pct_4_weeks": percent(
                F.sum("n").over(rolling_window), F.sum("n_week").over(rolling_window)
            ),
        }
    )


def _postings_per_skill(distinct_sets: DataFrame) -> DataFrame:
    return (
        explode_skills(distinct_sets, "n").groupBy("skill").agg(F.sum("n").alias("n"))
    )
