"""End-to-end refresh pipeline, from landed pages to published reports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.measures import coalesce_zero
from jobsieve.functions.skills import SkillDictionary
from jobsieve.operators.cohort import with_skills
from jobsieve.operators.integrity import require_valid_postings
from jobsieve.plans import collect, curate, publish
from jobsieve.plans.result import JobResult
from jobsieve.rules import FLAGS, PageRules, QualityRules, ReportRules
from jobsieve.sources.landed import read_landed, spread
from jobsieve.sources.schemas import POSTINGS
from jobsieve.sources.snapshots import Snapshot
from jobsieve.sources.store import Store


def refresh(
    store: Store,
    api_landing: str,
    downloads: str,
    as_of: date,
    output: str,
    dictionary: SkillDictionary,
    board_landing: str | None = None,
    quality_rules: QualityRules = QualityRules(),
    page_rules: PageRules = PageRules(),
    report_rules: ReportRules = ReportRules(),
    file_format: str = "parquet",
) -> JobResult:
    """Collect, validate, recover full texts, retag, and publish findings, health and `run_report`.

    Flags and full texts are updated in a single rewrite of the postings. Every commit is idempotent,
    so an interrupted refresh can simply be rerun. Nothing is published if a posting was lost or
    duplicated. The result rows summarize each posting in the final store.
    """
    store = store.numbered()
    initial_postings = store.postings()
    first_new_id = store.next_id(POSTINGS)
    page_fetches = spread(
        read_landed(store.spark, "page_fetches", downloads, file_format)
    )
    collected = collect.collect_api(store, api_landing, dictionary, file_format)
    runs = collected.reports["runs"]
    if board_landing:
        collected = collect.collect_board(
            collected.store, board_landing, dictionary, file_format
        )
        runs = runs.union(collected.reports["runs"])
    curated = curate.validate_and_recover(
        collected.store, as_of, page_fetches, quality_rules, page_rules
    )
    retagged = curate.retag(curated.store, dictionary)
    store = retagged.store
    require_valid_postings(store.postings(), keeping=initial_postings)
    reports = {
        "runs": runs,
        **curated.reports,
        **retagged.reports,
        "findings": publish.publish_findings(store, output, report_rules).rows,
        "health": publish.publish_health(store, output, report_rules).rows,
    }
    published = Snapshot.latest(store.spark, output).commit(
        replace={"run_report": _run_report(reports)}
    )
    reports["run_report"] = published.read("run_report")
    overview = with_skills(store.postings(), store.tags()).select(
        "job_id",
        (F.col("id") >= first_new_id).alias("is_new"),
        "title_normalized",
        "data_quality_flag",
        F.zeroifnull(F.length("description_full")).alias("full_text_chars"),
        "skills",
    )
    return JobResult(store, overview, reports)


def _run_report(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the stage summaries into a count `n` per `stage` and `item`."""

    def summarize_stage(
        stage: str, report_name: str, metrics: Mapping[str, Column | str]
    ) -> DataFrame:
        totals = reports[report_name].agg(
            *(coalesce_zero(F.sum(col)).alias(item) for item, col in metrics.items())
        )
        return totals.withColumn("stage", F.lit(stage)).unpivot(
            "stage", None, "item", "n"
        )

    collect_metrics = {
        item: item for item in ("total_found", "new_added", "duplicates", "errors")
    }
    flag_metrics = {flag: F.when(F.col("flag") == flag, F.col("n")) for flag in FLAGS}
    fetch_metrics = {
        item: f"n_{item}" for item in ("recovered", "failed", "not_fetched")
    }
    tag_metrics = {item: item for item in ("n_full", "n_snippet", "n_tags", "n_tagged")}
    return (
        summarize_stage("collect", "runs", collect_metrics)
        .union(summarize_stage("validate", "flag_mix", flag_metrics))
        .union(
            summarize_stage(
                "recover", "recovery_summary", {"was_reset": "n_reset", **fetch_metrics}
            )
        )
        .union(summarize_stage("retag", "retag_summary", tag_metrics))
    )
