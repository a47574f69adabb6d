"""Jobs that clean and enrich stored postings and tags. None of them deletes a posting.

Each job rewrites its table and commits it atomically with its reports, so an interrupted job leaves
no partial update. The written files also contain the job's audit columns, such as `outcome`.
Reports are aggregated from these columns, which are hidden from readers of the store.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.skills import SkillDictionary
from jobsieve.operators import (
    company_names,
    employer_profiles,
    enrichment,
    feed,
    full_text,
    health,
    quality,
    tagging,
)
from jobsieve.operators.ranking import count_by
from jobsieve.plans.result import JobResult
from jobsieve.rules import ROLES, LabelRule, PageRules, QualityRules
from jobsieve.sources.schemas import POSTINGS, TAGS
from jobsieve.sources.scratch import materialize
from jobsieve.sources.snapshots import Changes, ParquetFiles
from jobsieve.sources.store import ACTIVITY, Store


def validate(
    store: Store, as_of: date, rules: QualityRules = QualityRules()
) -> JobResult:
    """Recompute every posting's quality flag, and report repeat posters and the flag distribution."""
    flagged, repeat_posters = _recompute_flags(store, as_of, rules)
    return _rewrite_table(
        store, POSTINGS, flagged, lambda df: _flag_reports(df, repeat_posters)
    )


def recover_full_texts(
    store: Store, page_fetches: DataFrame, rules: PageRules = PageRules()
) -> JobResult:
    """Clear polluted full texts, then backfill full texts for clean postings from downloaded pages."""
    merged = full_text.merge_full_texts(store.as_stored(POSTINGS), page_fetches, rules)
    return _rewrite_table(store, POSTINGS, merged, _recovery_reports)


def validate_and_recover(
    store: Store,
    as_of: date,
    page_fetches: DataFrame,
    quality_rules: QualityRules = QualityRules(),
    page_rules: PageRules = PageRules(),
) -> JobResult:
    """Apply `validate` and then `recover_full_texts` in a single rewrite of the postings."""
    flagged, repeat_posters = _recompute_flags(store, as_of, quality_rules)
    merged = full_text.merge_full_texts(flagged, page_fetches, page_rules)
    return _rewrite_table(
        store,
        POSTINGS,
        merged,
        lambda rows: _flag_reports(rows, repeat_posters) | _recovery_reports(rows),
    )


def retag(store: Store, dictionary: SkillDictionary) -> JobResult:
    """Recompute the tags of clean postings from their `best_text`, preserving all other tags."""
    retagged = materialize(tagging.retag(store.postings(spread=True), dictionary))
    new_id = store.next_id(TAGS) + F.monotonically_increasing_id()
    tags = tagging.replace_tags(store.tags(), retagged).withColumn(
        "id", F.coalesce("id", new_id)
    )
    return _rewrite_table(
        store, TAGS, tags, lambda _: {"retag_summary": tagging.retag_summary(retagged)}
    )


def reclassify(store: Store, roles: Sequence[LabelRule] = ROLES) -> JobResult:
    """Reclassify every posting's role under the current rules, and report the role distribution."""
    postings = enrichment.reclassify_titles(store.as_stored(POSTINGS), roles)
    return _rewrite_table(
        store,
        POSTINGS,
        postings,
        lambda rows: {"role_spread": health.role_spread(rows)},
    )


def backfill_experience(store: Store) -> JobResult:
    """Backfill required experience from the full text where the snippet did not state it."""
    postings = enrichment.backfill_experience(store.as_stored(POSTINGS))
    return _rewrite_table(
        store,
        POSTINGS,
        postings,
        lambda rows: {"experience_origins": count_by(rows, "origin")},
    )


def backfill_profiles(store: Store) -> JobResult:
    """Backfill sector and size from the employer's other postings, and report conflicting values."""
    postings = store.as_stored(POSTINGS)
    employers = materialize(
        company_names.resolve_employers(postings).select("company", "employer")
    )
    value_counts = materialize(
        employer_profiles.count_entered_values(postings, employers)
    )
    backfilled = employer_profiles.fill_profiles(postings, employers, value_counts)
    conflicts = employer_profiles.conflicting_entries(value_counts)
    return _rewrite_table(
        store, POSTINGS, backfilled, lambda _: {"profile_conflicts": conflicts}
    )


def mark_inactive(
    store: Store, api_results: DataFrame, as_of: date, max_idle_days: int = 30
) -> JobResult:
    """Update `last_seen` from the search feed, and derive `is_active` from the days since then.

    Only these columns are written, so no text is read, shuffled or rewritten.
    """
    dates = store.postings().select("job_id", "date_scraped", "last_seen")
    activity = feed.mark_activity(dates, api_results, as_of, max_idle_days).drop(
        "date_scraped"
    )
    return _rewrite_table(
        store,
        ACTIVITY,
        activity,
        lambda rows: {"activity": count_by(rows, "is_active")},
    )


def _recompute_flags(
    store: Store, as_of: date, rules: QualityRules
) -> tuple[DataFrame, ParquetFiles]:
    """Return the postings with recomputed flags, and the staged repeat posters used to flag them."""
    postings = store.as_stored(POSTINGS)
    staged = store.snapshot.stage(
        {"repeat_posters": quality.repeat_posters(postings, rules)}
    )
    repeat_posters = staged["repeat_posters"]
    return (
        quality.assign_flags(postings, as_of, rules, repeat_posters.read(store.spark)),
        repeat_posters,
    )


def _flag_reports(
    written: DataFrame, repeat_posters: ParquetFiles
) -> dict[str, DataFrame | ParquetFiles]:
    return {"repeat_posters": repeat_posters, "flag_mix": quality.flag_mix(written)}


def _recovery_reports(written: DataFrame) -> dict[str, DataFrame]:
    attempted = written.filter(F.col("outcome").isin("recovered", "failed"))
    return {
        "recovery_summary": full_text.recovery_summary(written),
        "fetch_outcomes": full_text.fetch_outcomes(attempted),
    }


def _rewrite_table(
    store: Store,
    table: str,
    rows: DataFrame,
    build_reports: Callable[[DataFrame], Changes],
) -> JobResult:
    """Overwrite a table and commit it with the reports `build_reports` derives from the written rows."""
    staged = store.stage({table: rows}, keep_layout=True)
    written = staged[table].read(store.spark)
    reports = build_reports(written)
    store = store.commit(replace={**staged, **reports})
    return JobResult(
        store, written, {name: store.snapshot.read(name) for name in reports}
    )
