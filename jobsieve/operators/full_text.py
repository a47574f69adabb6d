"""Recover full job descriptions from fetched pages, since search results only have snippets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.dates import truncate_to_utc_hour
from jobsieve.functions.identity import url_host
from jobsieve.functions.markup import visible_text
from jobsieve.functions.measures import percent
from jobsieve.functions.text import is_non_empty, coalesce_empty, strip
from jobsieve.operators.cohort import is_clean
from jobsieve.operators.joins import build_bloom_filter, apply_bloom_filter
from jobsieve.operators.ranking import high_cardinality_breakdown
from jobsieve.operators.repeats import deduplicate
from jobsieve.rules import PageRules
from jobsieve.sources.scratch import materialize

ATTEMPT_ORDER = ("fetched_at", "fetch_id")

# Failure reasons for fetches that yield no description.
_TIMEOUT = "Timeout"
_SSL = "SSL error"
_TRANSPORT = "Error: %s"
_STATUS = "HTTP %d"
_EMPTY_INTERSTITIAL = "Interstitial with no real content after stripping chrome"
_TOO_SHORT = "Too short (%d chars) — likely blocked/JS-rendered"
_MESSAGE_CHARS = 100

_OK = 200
_FORBIDDEN = 403
_TOO_MANY_REQUESTS = 429


def extract_visible_text(page_fetches: DataFrame) -> DataFrame:
    """Return the full visible `text` of each fetch and its length, `n_chars`."""
    texts = page_fetches.select("fetch_id", visible_text("html").alias("text"))
    return texts.dropDuplicates(["fetch_id"]).withColumn("n_chars", F.length("text"))


def strip_boilerplate(df: DataFrame, rules: PageRules = PageRules()) -> DataFrame:
    """Add `is_interstitial` and strip portal navigation from the `text` of interstitial pages."""
    lowered = F.lower("text")
    is_interstitial = lowered.contains(rules.back_link.lower()) & lowered.contains(
        rules.portal.lower()
    )
    navigation_patterns = (
        rf"\Q{rules.portal}\E\s*",
        rf"{rules.search_form}\s*",
        # Match whitespace only from the start of a run, so long runs take linear time.
        rf"(?:‹\s*+|(?<!\s)\s++)?\Q{rules.back_link}\E\s*",
        rf"\A[^\n]*?\Q{rules.apply_button}\E",
    )
    content = F.col("text")
    for pattern in navigation_patterns:
        content = F.regexp_replace(content, f"(?iU){pattern}", "")
    return df.withColumn("is_interstitial", is_interstitial).withColumn(
        "text",
        F.when(F.col("is_interstitial"), strip(content)).otherwise(F.col("text")),
    )


def classify_attempts(
    page_fetches: DataFrame, rules: PageRules = PageRules()
) -> DataFrame:
    """Replace each fetch's HTML with `ok` and either the `text` to store or a failure `reason`.

    Does not shuffle, so duplicate rows are kept. Only pages with status 200 are parsed.
    """
    html = F.when(is_http_ok(), F.col("html"))
    return classify_texts(page_fetches.withColumn("text", visible_text(html)), rules)


def is_http_ok() -> Column:
    return F.isnull("error_kind") & (F.col("status") == _OK)


def classify_texts(fetches: DataFrame, rules: PageRules = PageRules()) -> DataFrame:
    """Classify fetches whose visible `text` is already extracted. See `classify_attempts`."""
    error_kind = F.col("error_kind")
    status = F.col("status")
    length = F.length("text")
    message = F.left(coalesce_empty("error_message"), F.lit(_MESSAGE_CHARS))
    reason = (
        F.when(error_kind == "timeout", _TIMEOUT)
        .when(error_kind == "ssl", _SSL)
        .when(_is_transport_failure(), F.format_string(_TRANSPORT, message))
        .when(status != _OK, F.format_string(_STATUS, status))
        .when(length >= rules.min_chars, None)
        .when(F.col("is_interstitial"), _EMPTY_INTERSTITIAL)
        .otherwise(F.format_string(_TOO_SHORT, length))
    )
    return (
        strip_boilerplate(fetches, rules)
        .withColumn("reason", reason)
        .withColumn("ok", F.isnull("reason"))
        .withColumn("text", F.when(F.col("ok"), F.left("text", F.lit(rules.max_chars))))
        .drop("html", "is_interstitial")
    )


def summarize_attempts(classified: DataFrame) -> DataFrame:
    """Return each posting's `n_attempts` and earliest `accepted` attempt, or else last `reason`.

    `accepted` is a struct of `fetched_at`, `fetch_id` and `text`. Partial aggregation emits at most
    one text per posting per task, so a posting with many attempts does not cause skew.
    """
    accepted = F.min(F.when(F.col("ok"), F.struct(*ATTEMPT_ORDER, "text")))
    last_reason = F.max_by("reason", F.struct(*ATTEMPT_ORDER))
    return classified.groupBy("job_id").agg(
        F.count("*").alias("n_attempts"),
        accepted.alias("accepted"),
        F.when(~F.max("ok"), last_reason).alias("reason"),
    )


def reset_polluted_texts(
    postings: DataFrame, rules: PageRules = PageRules()
) -> DataFrame:
    """Null out full texts that contain portal navigation and flag them with `was_reset`."""
    is_polluted = F.lower(coalesce_empty("description_full")).contains(
        rules.back_link.lower()
    )
    return postings.withColumn("was_reset", is_polluted).withColumn(
        "description_full", F.when(~F.col("was_reset"), F.col("description_full"))
    )


def fetch_candidates(postings: DataFrame, rules: PageRules = PageRules()) -> DataFrame:
    """Return clean postings that have a URL and a missing or polluted full text."""
    candidates = reset_polluted_texts(postings, rules).filter(
        _lacks_text() & is_clean()
    )
    was_polluted = F.col("was_reset").alias("was_polluted")
    return candidates.select("job_id", "title", "company", "url", was_polluted)


def candidate_attempts(
    postings: DataFrame, page_fetches: DataFrame, rules: PageRules = PageRules()
) -> DataFrame:
    """Return `summarize_attempts` output for the postings selected by `fetch_candidates`.

    Pages are classified map-side, so no HTML is shuffled. A Bloom filter drops most pages of
    non-candidate postings before parsing.
    """
    candidates = materialize(fetch_candidates(postings, rules).select("job_id"))
    classified = classify_attempts(
        apply_bloom_filter(page_fetches, build_bloom_filter(candidates), ["job_id"]),
        rules,
    )
    return summarize_attempts(classified).join(candidates, "job_id", "left_semi")


def merge_full_texts(
    postings: DataFrame, page_fetches: DataFrame, rules: PageRules = PageRules()
) -> DataFrame:
    """Merge recovered texts into postings, with audit columns `was_reset`, `outcome` and `reason`.

    Only postings without a full text are joined, so stored full texts are never shuffled.
    """
    reset_postings = reset_polluted_texts(postings, rules)
    outcome = (
        F.when(F.isnotnull("accepted"), "recovered")
        .when(F.isnotnull("reason"), "failed")
        .when(is_clean(), "not_fetched")
        .otherwise("skipped")
    )
    # Avoid splitting on the data quality flag, which may be computed in the same query plan.
    missing_text = (
        reset_postings.filter(_lacks_text())
        .join(candidate_attempts(postings, page_fetches, rules), "job_id", "left")
        .withColumn("description_full", F.coalesce("accepted.text", "description_full"))
        .select(*reset_postings.columns, outcome.alias("outcome"), "reason")
    )
    skipped = reset_postings.filter(~_lacks_text()).withColumn(
        "outcome", F.lit("skipped")
    )
    return missing_text.unionByName(skipped, allowMissingColumns=True)


def fetch_outcomes(attempt_summary: DataFrame) -> DataFrame:
    """Return the share of attempted postings per outcome: 'ok' or the failure `reason`."""
    outcomes = attempt_summary.select(
        F.coalesce("reason", F.lit("ok")).alias("outcome")
    )
    return high_cardinality_breakdown(outcomes, "outcome").select(
        "outcome", "n", "pct", "rank"
    )


def recovery_summary(merged: DataFrame) -> DataFrame:
    """Summarize `merge_full_texts` output in one row: reset and outcome counts, success rate."""
    outcomes = ("recovered", "failed", "not_fetched", "skipped")
    counts = merged.agg(
        F.count_if("was_reset").alias("n_reset"),
        *(F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in outcomes),
    )
    n_attempted = F.col("n_recovered") + F.col("n_failed")
    return counts.withColumn("pct_recovered", percent("n_recovered", n_attempted))


def success_by_host(
    page_fetches: DataFrame, rules: PageRules = PageRules()
) -> DataFrame:
    """Return total attempts, blocked attempts and the share of postings recovered per host."""
    attempts = classify_attempts(page_fetches, rules).select(
        "fetch_id", url_host("url").alias("host"), "job_id", "status", "ok"
    )
    posting_stats = (
        attempts.dropDuplicates(["fetch_id"])
        .groupBy("host", "job_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == _FORBIDDEN).alias("blocked"),
            F.max("ok").alias("is_recovered"),
        )
    )
    host_stats = posting_stats.groupBy("host").agg(
        F.sum("attempts").alias("n_attempts"),
        F.sum("blocked").alias("n_blocked"),
        F.count("*").alias("n_postings"),
        F.count_if("is_recovered").alias("n_recovered"),
    )
    return host_stats.withColumn("pct_recovered", percent("n_recovered", "n_postings"))


def hourly_health(page_fetches: DataFrame) -> DataFrame:
    """Count fetch attempts by outcome per UTC hour. Supports batch and streaming input."""
    status = F.col("status")
    outcome = (
        F.when(_is_transport_failure(), "transport")
        .when(status == _OK, "answered")
        .when(status.isin(_FORBIDDEN, _TOO_MANY_REQUESTS), "blocked")
        .otherwise("other_http")
    )
    attempts = page_fetches.select(
        "fetch_id",
        truncate_to_utc_hour("fetched_at").alias("hour_start"),
        outcome.alias("ending"),
    )
    outcomes = ("answered", "transport", "blocked", "other_http")
    hourly_counts = (
        deduplicate(attempts, "fetch_id")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_attempts"),
            *(
                F.count_if(F.col("ending") == name).alias(f"n_{name}")
                for name in outcomes
            ),
        )
    )
    n_failed = F.col("n_attempts") - F.col("n_answered")
    return hourly_counts.withColumn("pct_failed", percent(n_failed, "n_attempts"))


def _lacks_text() -> Column:
    return is_non_empty("url") & ~is_non_empty("description_full")


def _is_transport_failure() -> Column:
    return F.isnotnull("error_kind") | F.isnull("status")
