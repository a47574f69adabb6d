"""Queries that run a stream over all landed input and return the resulting table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsieve.config import DEFAULT_CONFIG, Config
from jobsieve.operators.cohort import with_skills
from jobsieve.queries.inputs import read_dictionary, create_scratch_store
from jobsieve.session import setting
from jobsieve.sources.landed import read_table, stream_landed, table_path
from jobsieve.sources.schemas import POSTINGS, RUNS, TAGS
from jobsieve.sources.scratch import scratch_folder
from jobsieve.sources.snapshots import Snapshot
from jobsieve.streaming import ingest, monitors

_PARTITIONS = "spark.sql.shuffle.partitions"


def ingest_stream(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Ingest the landed API search pages as a stream and return the inserted postings."""
    return _run_ingest_stream(
        spark, data_dir, "api_pages", ingest.start_api_ingest, config
    )


def ingest_listing_stream(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Ingest the landed job-board pages as a stream and return the inserted postings."""
    return _run_ingest_stream(
        spark, data_dir, "listing_pages", ingest.start_board_ingest, config
    )


def stream_full_text_merge(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Stream page fetches into the store and return the candidate postings with fetch attempts."""
    store = create_scratch_store(spark, data_dir)
    _run_stream(
        spark, data_dir, "page_fetches", ingest.start_text_merge, store, config.pages
    )
    return ingest.read_merged_texts(store.latest())


def stream_repeat_poster_alerts(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return an alert per company and title that reached `min_repeats`, with the date it did so."""
    output_dir = scratch_folder(spark)
    min_repeats = config.quality.min_repeats
    _run_stream(
        spark,
        data_dir,
        POSTINGS,
        monitors.start_repeat_poster_alerts,
        output_dir,
        min_repeats,
    )
    return monitors.ALERTS.read(Snapshot.latest(spark, output_dir))


def stream_daily_skill_demand(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count the distinct postings in the feed per day and skill."""
    output_dir = scratch_folder(spark)
    dictionary = read_dictionary(spark, data_dir, config)
    _run_stream(
        spark,
        data_dir,
        "api_results",
        monitors.start_skill_demand,
        output_dir,
        dictionary,
    )
    return monitors.SKILL_DEMAND.read(Snapshot.latest(spark, output_dir))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, blocked and failed page fetches per hour."""
    output_dir = scratch_folder(spark)
    _run_stream(
        spark, data_dir, "page_fetches", monitors.start_fetch_health, output_dir
    )
    return monitors.FETCH_HEALTH.read(Snapshot.latest(spark, output_dir))


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows during which each posting stayed listed."""
    output_dir = scratch_folder(spark)
    _run_stream(
        spark, data_dir, "api_results", monitors.start_listing_spells, output_dir
    )
    return monitors.LISTING_SESSIONS.read(Snapshot.latest(spark, output_dir))


def _run_ingest_stream(
    spark: SparkSession, data_dir: str, table: str, start: Callable, config: Config
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, TAGS, RUNS)
    dictionary = read_dictionary(spark, data_dir, config)
    _run_stream(spark, data_dir, table, start, store, dictionary)
    before, after = store.numbered(), store.latest()
    inserted_dfs = (
        after.table(name).filter(F.col("id") >= before.next_id(name))
        for name in (POSTINGS, TAGS)
    )
    ordered_skills = F.array_intersect(F.lit(dictionary.skills), "skills")
    return with_skills(*inserted_dfs).select(
        "job_id",
        "run_id",
        "title",
        "company",
        "url",
        "title_normalized",
        "work_mode",
        "date_posted",
        "date_scraped",
        ordered_skills.alias("skills"),
    )


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[..., StreamingQuery],
    *arguments
) -> None:
    """Run a streaming query over one table until all input is processed.

    Each shuffle partition opens a state store, and Spark cannot coalesce small ones. The input is
    bounded here, so the partition count is capped at the larger of its splits and the core count.
    """
    num_splits = read_table(spark, data_dir, table).rdd.getNumPartitions()
    max_partitions = max(num_splits, spark.sparkContext.defaultParallelism)
    with setting(
        spark, _PARTITIONS, min(max_partitions, int(spark.conf.get(_PARTITIONS)))
    ):
        query = start(
            stream_landed(spark, table, table_path(data_dir, table)), *arguments
        )
    query.awaitTermination()
