"""Jobs that process landed data without a store. Each returns its output tables, keyed by name."""

from pyspark.sql import DataFrame

from jobsieve.operators import search_audit, site_boilerplate, versions
from jobsieve.operators.joins import broadcast_if_small, semi_join
from jobsieve.rules import PageRules
from jobsieve.sources.scratch import materialize
from jobsieve.sources.snapshots import Snapshot

SEARCHES = "search_audit"
RERUNS = "searches_to_rerun"
BOILERPLATE = "site_boilerplate"
SIGHTINGS = "sightings"
VERSIONS = "posting_versions"


def publish_search_audit(api_pages: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the final status of every search and the list of searches to rerun."""
    target = Snapshot.latest(api_pages.sparkSession, output)
    staged = target.stage({SEARCHES: search_audit.audit_searches(api_pages)})
    reruns = (
        staged[SEARCHES].read(target.spark).filter("needs_rerun").drop("needs_rerun")
    )
    published = target.commit(replace={**staged, RERUNS: reruns})
    return {name: published.read(name) for name in (SEARCHES, RERUNS)}


def publish_boilerplate(
    page_fetches: DataFrame,
    output: str,
    min_postings: int = site_boilerplate.MIN_POSTINGS,
    min_percent: float = site_boilerplate.MIN_PERCENT,
    rules: PageRules = PageRules(),
) -> dict[str, DataFrame]:
    """Write the boilerplate phrases repeated across each site's pages, for review."""
    phrases = site_boilerplate.repeated_phrases(
        page_fetches, min_postings, min_percent, rules
    )
    target = Snapshot.latest(page_fetches.sparkSession, output)
    return {
        BOILERPLATE: target.commit(replace={BOILERPLATE: phrases}).read(BOILERPLATE)
    }


def update_history(api_results: DataFrame, history_path: str) -> dict[str, DataFrame]:
    """Merge a feed batch into the version history, ignoring sightings that are already stored.

    A late-arriving sighting can split an existing version, so sightings are persisted in the same
    commit. Versions are recomputed only for postings that have a new sighting.
    """
    history = Snapshot.latest(api_results.sparkSession, history_path)
    incoming = versions.tracked_sightings(api_results)
    if SIGHTINGS not in history.tables:
        new_sightings = history.stage({SIGHTINGS: incoming})[SIGHTINGS]
        all_versions = versions.posting_versions(new_sightings.read(history.spark))
    else:
        existing = history.read(SIGHTINGS)
        new_sightings = materialize(incoming.join(existing, "result_id", "left_anti"))
        if new_sightings.isEmpty():
            return {VERSIONS: history.read(VERSIONS)}
        affected_ids = materialize(new_sightings.select("job_id").distinct())
        recomputed = versions.posting_versions(
            materialize(semi_join(existing, affected_ids).union(new_sightings))
        )
        unchanged = history.read(VERSIONS).join(
            broadcast_if_small(affected_ids), "job_id", "left_anti"
        )
        all_versions = unchanged.unionByName(recomputed)
    history = history.commit(
        append={SIGHTINGS: new_sightings}, replace={VERSIONS: all_versions}
    )
    return {VERSIONS: history.read(VERSIONS)}
