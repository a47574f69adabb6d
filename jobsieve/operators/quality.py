"""Flag postings as likely spam, vague or stale.

No rows are dropped, because the share of low-quality postings is itself a market metric.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.dates import iso_date
from jobsieve.functions.measures import coalesce_zero
from jobsieve.functions.text import (
    contains_any,
    count_matching_phrases,
    normalize_text,
    has_min_words,
    coalesce_empty,
    word_count,
)
from jobsieve.functions.wording import role_of
from jobsieve.operators.cohort import in_cohort
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ranking import breakdown, count_by
from jobsieve.rules import CLEAN, ROLES, SPAM, STALE, VAGUE, LabelRule, QualityRules
from jobsieve.sources.scratch import materialize

_NO_VALUE = "(none)"


def repeat_posters(
    postings: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return companies that post the same title at least `rules.min_repeats` times.

    Titles are compared by text rather than by role, because a large employer can have many
    distinct openings for the same role.
    """
    title_counts = count_by(postings, "company", normalize_text("title").alias("title"))
    is_repeated = F.col("n") >= rules.min_repeats
    sort_key = F.struct((-F.col("n")).alias("order"), "title")
    company_stats = title_counts.groupBy("company").agg(
        F.min(F.when(is_repeated, sort_key))["title"].alias("top_title"),
        F.max("n").alias("n_repeats"),
        F.count_if(is_repeated).alias("n_repeated_titles"),
        F.sum("n").alias("n_postings"),
    )
    return company_stats.filter(F.col("n_repeats") >= rules.min_repeats)


def wording_signals(
    postings: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the quality signals derived from a posting's own text, and their underlying metrics."""
    templates = "|".join(rules.title_templates) or "(?!)"
    description = F.lower(coalesce_empty("description_raw"))
    signals = postings.withColumns(
        {
            "is_agency": contains_any(
                F.lower(coalesce_empty("company")), rules.agency_phrases
            ),
            "is_template": normalize_text(coalesce_empty("title")).rlike(
                rf"(?U)\A(?:{templates})"
            ),
            "n_words": word_count("description_raw"),
            "n_stock_phrases": count_matching_phrases(description, rules.stock_phrases),
        }
    )
    return signals.withColumn("is_vague", _is_vague(rules))


def quality_signals(
    postings: DataFrame,
    as_of: date,
    rules: QualityRules = QualityRules(),
    posters: DataFrame | None = None,
) -> DataFrame:
    """Add a non-null boolean column for each quality rule, and the underlying metrics.

    Pass `posters` to reuse a materialized result of `repeat_posters`.
    """
    if posters is None:
        posters = materialize(
            repeat_posters(postings, rules).select("company", "n_repeats")
        )
    joined = lookup_join(postings, posters.select("company", "n_repeats"), ["company"])
    signals = wording_signals(joined, rules).withColumns(
        {
            "is_repeat_poster": F.isnotnull("n_repeats"),
            "age_days": F.datediff(F.lit(as_of), iso_date(F.col("date_posted"))),
        }
    )
    return signals.withColumn("is_stale", _is_older_than(rules.stale_days))


def assign_flags(
    postings: DataFrame,
    as_of: date,
    rules: QualityRules = QualityRules(),
    posters: DataFrame | None = None,
) -> DataFrame:
    """Return the postings with `data_quality_flag` recomputed."""
    is_spam = F.col("is_repeat_poster") | F.col("is_agency") | F.col("is_template")
    flag = _flag(is_spam, F.col("is_vague"), F.col("is_stale"))
    flagged = quality_signals(postings, as_of, rules, posters).withColumn(
        "data_quality_flag", flag
    )
    return flagged.select(*dict.fromkeys([*postings.columns, "data_quality_flag"]))


def flag_mix(postings: DataFrame) -> DataFrame:
    """Return the posting count and percentage for each quality flag present."""
    flags = postings.select(F.col("data_quality_flag").alias("flag"))
    return breakdown(flags, "flag").select("flag", "n", "pct", "rank")


def repeat_poster_postings(
    postings: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return all postings from repeat posters, with each company's most repeated `top_title`."""
    posters = repeat_posters(postings, rules).select(
        "company", "top_title", "n_repeats"
    )
    return lookup_join(postings, materialize(posters), ["company"]).filter(
        F.isnotnull("n_repeats")
    )


def rule_change_impact(
    postings: DataFrame,
    as_of: date,
    rules: QualityRules = QualityRules(),
    roles: Sequence[LabelRule] = ROLES,
) -> DataFrame:
    """Count postings by transition from their stored flag and role to the recomputed ones."""
    baseline = postings.withColumn("old_flag", F.col("data_quality_flag"))
    transitions = count_by(
        assign_flags(baseline, as_of, rules),
        "old_flag",
        F.col("data_quality_flag").alias("new_flag"),
        F.col("title_normalized").alias("old_role"),
        role_of("title", roles).alias("new_role"),
    )
    was_in = in_cohort("old_flag", "old_role")
    is_in = in_cohort("new_flag", "new_role")
    change = (
        F.when(was_in & is_in, "stays").when(is_in, "enters").when(was_in, "leaves")
    )
    labelled = transitions.select(
        *transitions.columns[:-1], change.otherwise("outside").alias("move"), "n"
    )
    return labelled.fillna(_NO_VALUE, ["old_flag", "old_role"])


def threshold_sweep(
    postings: DataFrame,
    as_of: date,
    min_words: Sequence[int] = (20, 40, 60),
    min_repeats: Sequence[int] = (4, 8, 16),
    stale_days: Sequence[int] = (30, 60, 90),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the flag counts for every combination of the three thresholds.

    Postings are pre-aggregated by the thresholds they cross. The parameter grid is then applied to
    that small aggregate, so the sweep needs no more scans than a single combination.
    """
    signals = quality_signals(
        postings, as_of, replace(rules, min_repeats=min(min_repeats))
    )
    has_spam_pattern = F.col("is_agency") | F.col("is_template")
    buckets = count_by(
        signals,
        _crossed_thresholds(
            {n: _is_vague(replace(rules, min_words=n)) for n in min_words}
        ).alias("vague_at"),
        _crossed_thresholds(
            {n: has_spam_pattern | (F.col("n_repeats") >= n) for n in min_repeats}
        ).alias("spam_at"),
        _crossed_thresholds({n: _is_older_than(n) for n in stale_days}).alias(
            "stale_at"
        ),
    )
    # A zero-count bucket guarantees one output row per combination, even for empty input.
    empty_bucket = postings.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("n")
    )
    param_names = ("min_words", "min_repeats", "stale_days")
    grid = zip(param_names, zip(*product(min_words, min_repeats, stale_days)))
    combinations = F.arrays_zip(
        *(F.lit(list(values)).alias(name) for name, values in grid)
    )
    flag = _flag(
        F.array_contains("spam_at", F.col("min_repeats")),
        F.array_contains("vague_at", F.col("min_words")),
        F.array_contains("stale_at", F.col("stale_days")),
    )
    flag_by_column = {
        "n_spam": SPAM,
        "n_vague": VAGUE,
        "n_stale": STALE,
        "n_clean": CLEAN,
    }
    return (
        buckets.unionByName(empty_bucket, allowMissingColumns=True)
        .select("*", F.inline(combinations))
        .groupBy(*param_names)
        .agg(
            *(
                coalesce_zero(F.sum(F.when(flag == value, F.col("n")))).alias(name)
                for name, value in flag_by_column.items()
            )
        )
    )


def _flag(is_spam: Column, is_vague: Column, is_stale: Column) -> Column:
    return (
        F.when(is_spam, SPAM)
        .when(is_vague, VAGUE)
        .when(is_stale, STALE)
        .otherwise(CLEAN)
    )


def _is_vague(rules: QualityRules) -> Column:
    is_generic = F.col("n_stock_phrases") >= rules.min_stock_phrases
    return ~has_min_words("description_raw", rules.min_words) | (
        is_generic
        & ~has_min_words("description_raw", rules.min_words_with_stock_phrases)
    )


def _is_older_than(days: int) -> Column:
    return F.coalesce(F.col("age_days") > days, F.lit(False))


def _crossed_thresholds(conditions: dict[int, Column]) -> Column:
    """Return an array of the thresholds whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(cond, threshold) for threshold, cond in conditions.items()))
    )
