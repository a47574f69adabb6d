"""Streaming queries that incrementally update an `UpsertTable` in an output directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsieve.functions.skills import SkillDictionary
from jobsieve.functions.text import normalize_text
from jobsieve.operators import feed, full_text
from jobsieve.operators.ranking import count_by
from jobsieve.operators.repeats import deduplicate
from jobsieve.operators.tagging import explode_skills
from jobsieve.rules import QualityRules
from jobsieve.sources.scratch import materialize
from jobsieve.streaming.runner import MicroBatch, UpsertTable, start

FETCH_HEALTH = UpsertTable("fetch_health", ["hour_start"])
SKILL_DEMAND = UpsertTable("daily_skill_demand", ["day", "skill"])
LISTING_SESSIONS = UpsertTable("listing_spells", ["job_id"])
ALERTS = UpsertTable("repeat_poster_alerts", ["company", "title_key"])
TITLE_COUNTS = UpsertTable("title_tallies", ALERTS.key)
TABLES = (FETCH_HEALTH, SKILL_DEMAND, LISTING_SESSIONS, ALERTS, TITLE_COUNTS)


def start_fetch_health(
    page_fetches: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `FETCH_HEALTH`: hourly counts of answered, blocked and failed page fetches."""
    return _start_aggregate_upsert(
        full_text.hourly_health(page_fetches), FETCH_HEALTH, output, interval
    )


def start_skill_demand(
    api_results: DataFrame,
    output: str,
    dictionary: SkillDictionary,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `SKILL_DEMAND`: daily counts of distinct observed postings that mention each skill."""
    skills = dictionary.skills_in("description_raw")
    tagged_df = feed.sightings(api_results).withColumn("skills", skills)
    mentions_df = explode_skills(tagged_df, F.col("run_date").alias("day"), "job_id")
    deduplicated_df = deduplicate(mentions_df, "day", "skill", "job_id")
    counts_df = deduplicated_df.groupBy("day", "skill").agg(
        F.count("*").alias("n_postings")
    )
    return _start_aggregate_upsert(counts_df, SKILL_DEMAND, output, interval)


def start_listing_spells(
    api_results: DataFrame,
    output: str,
    max_gap_hours: int = 168,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `LISTING_SESSIONS`: each posting's sightings, sessionized by `max_gap_hours`.

    A late-arriving sighting can merge two sessions, so each batch rewrites all sessions of the
    postings it contains.
    """

    def process_batch(batch: MicroBatch) -> None:
        partial_sessions_df = materialize(
            feed.build_partial_sessions(batch.rows, max_gap_hours)
        )
        combined_df = LISTING_SESSIONS.with_current(batch.snapshot, partial_sessions_df)
        batch.upsert(
            (LISTING_SESSIONS, feed.merge_sessions(combined_df, max_gap_hours))
        )

    deduplicated_df = feed.deduplicate_results(
        feed.sightings(api_results), "job_id", "seen_at"
    )
    return start(
        deduplicated_df, LISTING_SESSIONS.name, output, process_batch, interval
    )


def start_repeat_poster_alerts(
    postings: DataFrame,
    output: str,
    min_repeats: int = QualityRules.min_repeats,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `ALERTS`: titles a company has posted at least `min_repeats` times, and since when.

    State per title is limited to its count and its `min_repeats` earliest dates.
    """

    def get_earliest_days(days: Column) -> Column:
        return F.slice(F.sort_array(days), 1, min_repeats).alias("days")

    def process_batch(batch: MicroBatch) -> None:
        repeated_day = F.array_repeat(
            "day", F.least("n", F.lit(min_repeats)).cast("int")
        )
        daily_counts_df = count_by(batch.rows, *ALERTS.key, "day").withColumn(
            "days", repeated_day
        )
        title_counts_df = materialize(
            TITLE_COUNTS.with_current(
                batch.snapshot, materialize(daily_counts_df.drop("day"))
            )
            .groupBy(*ALERTS.key)
            .agg(
                F.sum("n").alias("n"),
                get_earliest_days(F.flatten(F.collect_list("days"))),
            )
        )
        alerts_df = title_counts_df.filter(F.col("n") >= min_repeats).withColumns(
            {"first_day": F.array_min("days"), "reached_day": F.array_max("days")}
        )
        batch.upsert((TITLE_COUNTS, title_counts_df), (ALERTS, alerts_df.drop("days")))

    titles_df = postings.select(
        "company", normalize_text("title"), "date_scraped"
    ).toDF(*ALERTS.key, "day")
    return start(titles_df, ALERTS.name, output, process_batch, interval)


def _start_aggregate_upsert(
    aggregated_df: DataFrame, table: UpsertTable, output: str, interval: str | None
) -> StreamingQuery:
    def process_batch(batch: MicroBatch) -> None:
        batch.upsert((table, batch.rows))

    return start(
        aggregated_df, table.name, output, process_batch, interval, output_mode="update"
    )
