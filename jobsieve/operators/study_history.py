"""Computes point-in-time findings for each collection day from the postings collected up to that day.

A posting's flag changes at most twice: when it becomes stale, and when its company becomes a
repeat poster. Every metric is a sum over postings, so it is a running total of those few deltas.
The cost is therefore O(postings + days) rather than O(postings * days).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.dates import iso_date
from jobsieve.functions.measures import coalesce_zero, percent
from jobsieve.functions.text import normalize_text
from jobsieve.operators.cohort import is_tagged, build_market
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
from jobsieve.operators.quality import wording_signals
from jobsieve.operators.ranking import count_by
from jobsieve.rules import CLEAN, FLAGS, SPAM, STALE, VAGUE, QualityRules, ReportRules
from jobsieve.sources.scratch import materialize

FLAG_MIX = 0

_OPEN_END_DATE = date.max
_TOP_SKILLS, _TOP_COMPANIES = 15, 10
_MEASURES = ("n", "n_tagged", "n_skills")


def flag_spans(postings: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per posting and `data_quality_flag`, valid over the interval [`start`, `stop`).

    Repeated titles are counted among the postings collected up to each day. Open-ended intervals
    use the maximum date as `stop`.
    """
    scraped_date = F.col("date_scraped")
    open_end = F.lit(_OPEN_END_DATE)
    dated = postings.filter(scraped_date.isNotNull())
    signals = lookup_join(
        wording_signals(dated, rules),
        _repeat_poster_start_days(dated, rules),
        ["company"],
    )
    is_always_spam = F.col("is_agency") | F.col("is_template")
    spam_start = F.greatest(
        scraped_date, F.when(~is_always_spam, F.coalesce("repeat_day", open_end))
    )
    stale_date = F.date_add(iso_date(F.col("date_posted")), rules.stale_days + 1)
    stale_start = F.least(
        spam_start, F.greatest(scraped_date, F.coalesce(stale_date, open_end))
    )

    def build_span(flag: str, start: Column, stop: Column) -> Column:
        flag = F.lit(flag).alias("data_quality_flag")
        return F.struct(flag, start.alias("start"), stop.alias("stop"))

    pre_spam_spans = F.when(
        F.col("is_vague"), F.array(build_span(VAGUE, scraped_date, spam_start))
    ).otherwise(
        F.array(
            build_span(CLEAN, scraped_date, stale_start),
            build_span(STALE, stale_start, spam_start),
        )
    )
    spans = F.inline(
        F.array_append(pre_spam_spans, build_span(SPAM, spam_start, open_end))
    )
    return signals.select(*postings.drop("data_quality_flag").columns, spans).filter(
        "start < stop"
    )


def replay_findings(
    postings: DataFrame,
    tags: DataFrame,
    quality_rules: QualityRules = QualityRules(),
    report_rules: ReportRules = ReportRules(),
) -> DataFrame:
    """Return the `value` of each finding and subject for every `day` a posting was collected.

    Finding 0 counts the postings per flag as of that day. The others are the `key_figures` of that
    day's cohort, with top-N lists ranked per day. The stored roles and tags apply to all days.
    """
    columns = (
        "job_id",
        "title",
        "title_normalized",
        "company",
        "date_scraped",
        "data_quality_flag",
    )
    spans = materialize(
        flag_spans(postings, quality_rules).select(*columns, "start", "stop")
    )
    market = build_market(spans, tags, report_rules)
    terms = _flag_terms(spans).unionByName(_market_terms(market), True)
    totals = _running_totals(
        terms.unionByName(_size_terms(market), True), KEY, _MEASURES
    )
    return _daily_figures(
        _expand_to_collection_days(materialize(totals), spans), report_rules
    )


def _repeat_poster_start_days(postings: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `repeat_day` on which each repeat poster first reached the repeat threshold."""
    daily_counts = count_by(
        postings, "company", normalize_text("title").alias("title"), "date_scraped"
    )
    running_count = F.sum("n").over(
        Window.partitionBy("company", "title").orderBy("date_scraped")
    )
    repeats = daily_counts.withColumn("n", running_count).filter(
        F.col("n") >= rules.min_repeats
    )
    return materialize(
        repeats.groupBy("company").agg(F.min("date_scraped").alias("repeat_day"))
    )


def _subject(finding: int, subject: Column) -> Column:
    return F.struct(
        F.lit(finding).alias("finding"), subject.cast("string").alias("subject")
    )


def _terms(spans: DataFrame, subjects: Column, *measures: Column | str) -> DataFrame:
    """Explode each span into one row per subject, with a count of 1 for its interval."""
    return spans.select(
        F.inline(subjects), "start", "stop", F.lit(1).alias("n"), *measures
    )


def _flag_terms(spans: DataFrame) -> DataFrame:
    return _terms(spans, F.array(_subject(FLAG_MIX, F.col("data_quality_flag"))))


def _market_terms(market: DataFrame) -> DataFrame:
    seniority = F.when(F.col("is_entry"), "entry_level").otherwise("rest")
    subjects = F.concat(
        F.array(_subject(ENTRY_BAR, seniority), _subject(ROLE_DEMAND, F.col("role"))),
        F.transform("skills", lambda skill: _subject(SKILL_DEMAND, skill)),
    )
    return _terms(
        market, subjects, is_tagged().cast("int").alias("n_tagged"), "n_skills"
    )


def _size_terms(market: DataFrame) -> DataFrame:
    """Count companies by size (number of postings) to avoid a row per company and day.

    With P postings, there are fewer than sqrt(2P) distinct sizes at any time.
    """
    sizes = _running_totals(market.withColumn("n", F.lit(1)), ["company"], ["n"])
    sizes = sizes.withColumnRenamed("n", "size")
    return _terms(sizes, F.array(_subject(CONCENTRATION, F.col("size"))))


def _running_totals(
    spans: DataFrame, key_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return non-overlapping intervals per key, summing the spans that cover each and omitting gaps.

    Deltas are pre-aggregated by date, so each key has at most one row per date.
    """
    deltas = (
        spans.select(
            *key_cols,
            *measures,
            F.posexplode(F.array("stop", "start")).alias("opens", "start"),
        )
        .groupBy(*key_cols, "start")
        .agg(
            *(
                F.sum((2 * F.col("opens") - 1) * F.col(name)).alias(name)
                for name in measures
            )
        )
    )
    window = Window.partitionBy(*key_cols).orderBy("start")
    totals = {name: F.sum(name).over(window) for name in measures}
    return deltas.withColumns(totals | {"stop": F.lead("start").over(window)}).filter(
        "n > 0"
    )


def _expand_to_collection_days(totals: DataFrame, spans: DataFrame) -> DataFrame:
    """Explode each running total into one row per collection `day` in its interval."""
    boundaries = F.explode(F.array("start", "stop")).alias("day")
    is_collection = (
        F.max(F.col("day") == F.col("date_scraped")).cast("int").alias("is_collection")
    )
    dates = (
        spans.select("date_scraped", boundaries)
        .groupBy("day")
        .agg(is_collection)
        .coalesce(1)
    )
    day_index = F.sum("is_collection").over(Window.orderBy("day")) - F.col(
        "is_collection"
    )
    calendar = materialize(dates.withColumn("number", day_index))
    for bound in ("start", "stop"):
        totals = lookup_join(
            totals,
            calendar.select("day", "number").toDF(bound, f"{bound}_number"),
            [bound],
        )
    first = F.col("start_number")
    last = F.col("stop_number") - 1
    exploded = totals.filter(first <= last).withColumn(
        "number", F.explode(F.sequence(first, last))
    )
    collection_days = calendar.filter("is_collection = 1")
    return materialize(
        exploded.join(collection_days, "number").select("day", *KEY, *_MEASURES)
    )


def _daily_figures(daily_totals: DataFrame, rules: ReportRules) -> DataFrame:
    def filter_finding(finding: int) -> DataFrame:
        return with_cohort_size.filter(F.col("finding") == finding)

    def select_figures(finding: int, df: DataFrame, value: Column | str) -> DataFrame:
        return df.select("day", F.lit(finding), "subject", value).toDF(
            "day", *KEY, "value"
        )

    def pivot_subjects(
        finding: int, subjects: Sequence[str], value: Column
    ) -> DataFrame:
        """Pivot to one column per subject, filling in 0 on days where the subject is missing."""
        values = (
            coalesce_zero(F.max(F.when(F.col("subject") == subject, value)))
            for subject in subjects
        )
        return (
            filter_finding(finding).groupBy("day").agg(*values).toDF("day", *subjects)
        )

    n = F.col("n")
    day_window = Window.partitionBy("day")
    n_cohort = F.sum(F.when(F.col("finding") == ROLE_DEMAND, n)).over(day_window)
    with_cohort_size = daily_totals.withColumn("n_cohort", n_cohort)
    share = percent("n", "n_cohort")
    mean = coalesce_zero(F.try_divide("n_skills", "n_tagged"))

    flag_counts = pivot_subjects(FLAG_MIX, FLAGS, n)
    means = pivot_subjects(ENTRY_BAR, ("entry_level", "rest"), mean).filter(
        "entry_level > 0"
    )
    rank = F.row_number().over(day_window.orderBy(n.desc(), "subject"))
    top_skills = (
        filter_finding(SKILL_DEMAND)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= _TOP_SKILLS)
    )
    size = F.col("subject").try_cast("long")
    remaining_slots = _TOP_COMPANIES - (
        F.sum("n").over(day_window.orderBy(size.desc())) - n
    )
    top_companies = (
        filter_finding(CONCENTRATION)
        .withColumn("held", size * F.least(n, F.greatest(remaining_slots, F.lit(0))))
        .groupBy("day", "n_cohort")
        .agg(F.lit(TOP_TEN).alias("subject"), F.sum("held").alias("n"))
    )
    return (
        select_figures(
            FLAG_MIX, flag_counts.unpivot("day", None, "subject", "value"), "value"
        )
        .union(
            select_figures(
                ENTRY_BAR, means.unpivot("day", None, "subject", "value"), "value"
            )
        )
        .union(select_figures(SKILL_DEMAND, top_skills, share))
        .union(select_figures(ROLE_DEMAND, filter_finding(ROLE_DEMAND), share))
        .union(select_figures(CONCENTRATION, top_companies, share))
        .union(
            select_figures(
                ROLE_PROFILES,
                filter_finding(ROLE_DEMAND).filter(n >= rules.min_role_postings),
                mean,
            )
        )
    )
