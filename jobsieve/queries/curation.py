"""Curation queries for stored postings: quality flags, descriptions, skill tags and roles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.config import DEFAULT_CONFIG, Config
from jobsieve.functions.text import is_non_empty
from jobsieve.operators import full_text, quality, tagging
from jobsieve.plans import curate, landing
from jobsieve.queries.inputs import (
    DEFAULT_DATE,
    read_dictionary,
    read_postings,
    read_repartitioned,
    create_scratch_store,
)
from jobsieve.sources.landed import read_table
from jobsieve.sources.schemas import POSTINGS, TAGS
from jobsieve.sources.scratch import scratch_folder


def validate_postings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_DATE,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Recompute and store each posting's quality flag: likely spam, vague, stale or clean."""
    store = curate.validate(
        create_scratch_store(spark, data_dir), as_of, config.quality
    ).store
    return store.postings().select("job_id", "data_quality_flag")


def quality_signals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_DATE,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the result of every quality rule for each posting, to explain its flag."""
    return quality.quality_signals(
        read_postings(spark, data_dir), as_of, config.quality
    ).select(
        "job_id",
        "is_repeat_poster",
        "is_agency",
        "is_template",
        "n_words",
        "n_stock_phrases",
        "is_vague",
        "age_days",
        "is_stale",
    )


def repeat_posters(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find companies that post the same title suspiciously often."""
    return quality.repeat_posters(read_postings(spark, data_dir), config.quality)


def repeat_poster_postings(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return all postings from companies flagged for repeating any title."""
    postings = read_postings(spark, data_dir).select("job_id", "company", "title")
    return quality.repeat_poster_postings(postings, config.quality)


def quality_breakdown(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_DATE,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the distribution of quality flags under the current rules."""
    postings = read_postings(spark, data_dir)
    return quality.flag_mix(quality.assign_flags(postings, as_of, config.quality))


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_DATE,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Report how revalidating and reclassifying would move postings into and out of the cohort."""
    postings = read_postings(spark, data_dir)
    return quality.rule_change_impact(postings, as_of, config.quality, config.roles)


def quality_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_DATE,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the flag distribution under stricter and looser word, repeat and age thresholds."""
    return quality.threshold_sweep(
        read_postings(spark, data_dir), as_of, rules=config.quality
    )


def recover_full_descriptions(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Store full descriptions from downloaded pages and return the outcome for each posting."""
    store = create_scratch_store(spark, data_dir)
    downloads = _read_downloads(spark, data_dir)
    result = curate.recover_full_texts(store, downloads, config.pages)
    return result.rows.select(
        "job_id", "was_reset", "outcome", "reason", "description_full"
    )


def fetch_candidates(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the download queue: clean postings that still lack a usable full text."""
    return full_text.fetch_candidates(read_postings(spark, data_dir), config.pages)


def extract_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each downloaded page's text, excluding scripts, navigation, header and footer."""
    return full_text.extract_visible_text(_read_downloads(spark, data_dir))


def strip_boilerplate(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each stored full text with any portal navigation removed."""
    postings = read_postings(spark, data_dir).filter(is_non_empty("description_full"))
    texts = postings.select("job_id", F.col("description_full").alias("text"))
    stripped = full_text.strip_boilerplate(texts, config.pages)
    return stripped.select("job_id", "is_interstitial", "text")


def gate_fetched_text(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Validate each download and return the text to store or the rejection reason."""
    attempts = full_text.classify_attempts(
        _read_downloads(spark, data_dir), config.pages
    )
    return attempts.select("fetch_id", "job_id", "ok", "reason", "text").dropDuplicates(
        ["fetch_id"]
    )


def fetch_outcomes(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the success rate of full-text recovery and its failures by reason."""
    postings = read_postings(spark, data_dir)
    downloads = _read_downloads(spark, data_dir)
    return full_text.fetch_outcomes(
        full_text.candidate_attempts(postings, downloads, config.pages)
    )


def fetch_success_by_host(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize successful and blocked full-text downloads by host."""
    return full_text.success_by_host(_read_downloads(spark, data_dir), config.pages)


def discover_site_boilerplate(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find text repeated across each host's pages and how often it ends up in a description."""
    downloads = _read_downloads(spark, data_dir)
    output_dir = scratch_folder(spark)
    return landing.publish_boilerplate(downloads, output_dir, rules=config.pages)[
        landing.BOILERPLATE
    ]


def reextract_skills(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Recompute and store tags for the clean postings and return the full tag table."""
    dictionary = read_dictionary(spark, data_dir, config)
    result = curate.retag(create_scratch_store(spark, data_dir, TAGS), dictionary)
    return result.rows.select("job_id", "skill", "origin")


def tag_skills(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Tag each posting with the dictionary skills found in its best available description."""
    tagged = tagging.tag_postings(
        _read_posting_texts(spark, data_dir), read_dictionary(spark, data_dir, config)
    )
    return tagged.select("job_id", "text_source", "skills", "n_skills")


def retag_summary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the text sources and tag coverage of a re-tagging dry run."""
    retagged = tagging.retag(
        _read_posting_texts(spark, data_dir), read_dictionary(spark, data_dir, config)
    )
    return tagging.retag_summary(retagged)


def dictionary_pattern_audit(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Flag dictionary patterns that never match, are redundant or would match titles as skills."""
    return tagging.audit_patterns(
        _read_posting_texts(spark, data_dir), read_dictionary(spark, data_dir, config)
    )


def full_text_skill_gain(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Measure how much of each skill's demand appears only in full texts and not in snippets."""
    return tagging.full_text_gain(
        _read_posting_texts(spark, data_dir), read_dictionary(spark, data_dir, config)
    )


def recompute_titles(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Update each posting's role using the current rules and return whether it changed."""
    result = curate.reclassify(create_scratch_store(spark, data_dir), config.roles)
    return result.rows.select("job_id", "title_normalized", "changed")


def backfill_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing experience ranges from the postings' full texts."""
    result = curate.backfill_experience(create_scratch_store(spark, data_dir))
    return result.rows.select("job_id", "experience_min", "experience_max", "origin")


def backfill_employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing sector and company size from each employer's manually entered values."""
    result = curate.backfill_profiles(create_scratch_store(spark, data_dir))
    profile_columns = ("sector", "sector_origin", "company_size", "size_origin")
    return result.rows.select("job_id", "employer", *profile_columns, "has_conflict")


def mark_inactive_postings(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Record when each posting was last seen in the feed and whether it is still active."""
    api_results = read_table(spark, data_dir, "api_results")
    result = curate.mark_inactive(
        create_scratch_store(spark, data_dir), api_results, as_of
    )
    return result.rows.select("job_id", "n_sightings", "last_seen", "is_active")


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "page_fetches")


def _read_posting_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, POSTINGS)
