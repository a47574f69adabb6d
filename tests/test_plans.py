"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from jobsieve.queries import audits, collection, curation, market
from tests.support import get_exchange_columns, recorded_work


@pytest.fixture
def plan_of(spark, sample_dir, no_broadcast, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        market.top_skills,
        market.top_skill_pairs,
        market.skill_pair_lift,
        market.skill_combination,
        market.weekly_skill_trend,
        market.entry_skill_gap,
        market.role_profile,
        market.market_kpis,
        market.dashboard_slices,
        market.company_concentration,
        audits.company_name_audit,
    ],
)
def test_reports_push_down_filters_prune_text_columns_and_avoid_python_udfs(
    plan_of, query
):
    plan = plan_of(query)
    assert "EqualTo(data_quality_flag,clean)" in plan
    assert not re.search("description_|Python|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "query", [market.top_skills, market.role_profile, market.entry_skill_gap]
)
def test_shares_and_totals_scan_each_table_once(plan_of, query):
    assert count_nodes(plan_of(query), "Scan parquet") == 2


@pytest.mark.parametrize(
    "query, text_columns",
    [
        (curation.tag_skills, 1),
        (curation.retag_summary, 1),
        (curation.full_text_skill_gain, 2),
        (curation.dictionary_pattern_audit, 2),
        (curation.gate_fetched_text, 1),
        (curation.fetch_success_by_host, 1),
        (collection.parse_card_ranges, 1),
    ],
)
def test_uses_one_arrow_udf_evaluation_per_text_column(plan_of, query, text_columns):
    plan = plan_of(query)
    assert count_nodes(plan, "ArrowEvalPython") == text_columns
    assert count_nodes(plan, "BatchEvalPython") == 0


@pytest.mark.parametrize("query", [market.domain_demand, market.skill_rate_by_role])
def test_skill_filter_is_pushed_down(plan_of, query):
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(skill", plan_of(query))


@pytest.mark.parametrize(
    "query, wide, parser",
    [
        (collection.read_search_results, "body", "parseJson"),
        (collection.project_api_postings, "body", "parseJson"),
        (collection.collect_api_postings, "body", "parseJson"),
        (collection.collect_listing_postings, "html", "read_records"),
        (curation.recover_full_descriptions, "html", "read_visible_text"),
        (curation.fetch_outcomes, "html", "read_visible_text"),
    ],
)
def test_raw_pages_are_parsed_once_and_never_shuffled(
    spark, sample_dir, no_broadcast, monkeypatch, query, wide, parser
):
    for module in ("queries.inputs", "plans.collect"):
        monkeypatch.setattr(f"jobsieve.{module}.spread", lambda df: df)
    with recorded_work(spark) as (_, plans):
        query(spark, sample_dir).write.format("noop").mode("append").save()
    assert get_exchange_columns(plans) and wide not in get_exchange_columns(plans)
    assert sum(parser in plan for plan in plans) == 1


def test_mark_inactive_postings_prunes_text_columns(spark, sample_dir, no_broadcast):
    with recorded_work(spark) as (_, plans):
        curation.mark_inactive_postings(spark, sample_dir).collect()
    assert "job_id" in get_exchange_columns(plans) and "description_" not in "".join(
        plans
    )
