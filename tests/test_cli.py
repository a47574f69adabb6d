import pytest

from jobsieve.cli import QUERIES, STREAMS, main
from jobsieve.config import load_config
from jobsieve.operators.cohort import select_cohort
from jobsieve.sources.snapshots import Snapshot
from jobsieve.sources.store import Store

CUSTOM_RULES = r"""
[quality]
agency_phrases = ["firm"]

[[roles]]
name = "Senior Analyst"
any_of = ["senior"]

[skills]
Teamwork = ['\bteam\b']
"""


def run_cli(*args) -> None:
    main([str(arg) for arg in args])


def test_pipeline_end_to_end(spark, odd_dir, tmp_path, capsys):
    store = tmp_path / "store"
    output = tmp_path / "output"
    rules = tmp_path / "rules.toml"
    rules.write_text(CUSTOM_RULES)

    def input_path(name):
        return f"{odd_dir}/{name}.parquet"

    run_cli(
        "setup",
        store,
        "--jobs",
        input_path("jobs"),
        "--job-skills",
        input_path("job_skills"),
    )
    run_cli(
        "collect-api",
        store,
        input_path("api_pages"),
        "--dictionary",
        input_path("skill_patterns"),
    )
    run_cli("collect-board", store, input_path("listing_pages"))
    run_cli("collect-feed", store, input_path("api_results"))
    run_cli(
        "validate",
        store,
        "--as-of",
        "2024-03-01",
        "--config",
        rules,
        "--stale-days",
        9999,
    )
    run_cli("recover", store, input_path("page_fetches"))
    run_cli("retag", store, "--config", rules)
    run_cli("reclassify", store, "--config", rules)
    run_cli("backfill-experience", store)
    run_cli("mark-inactive", store, input_path("api_results"))
    run_cli("compact", store)
    for command in ("fetch-list", "findings", "health", "dashboard", "audit"):
        run_cli(command, store, output)

    final_store = Store.open(spark, str(store))
    assert final_store.postings().filter("data_quality_flag = 'stale'").isEmpty()
    capsys.readouterr()
    run_cli("show", output, "findings")
    stdout = capsys.readouterr().out
    assert "Teamwork" in stdout and "Senior Analyst" in stdout

    run_cli(
        "query",
        "validate_postings",
        store,
        "--as-of",
        "2030-01-01",
        "--write",
        tmp_path / "trial",
    )
    assert (
        not spark.read.parquet(str(tmp_path / "trial"))
        .filter("data_quality_flag = 'stale'")
        .isEmpty()
    )
    assert final_store.latest() == final_store


def test_refresh_empty_store_from_json_lines(spark, odd_dir, tmp_path, capsys):
    input_paths = [
        tmp_path / name for name in ("api_pages", "page_fetches", "listing_pages")
    ]
    for path in input_paths:
        spark.read.parquet(f"{odd_dir}/{path.name}.parquet").write.json(str(path))
    store = tmp_path / "store"
    options = ("--format", "json", "--as-of", "2024-03-01")
    run_cli("setup", store)
    run_cli(
        "refresh",
        store,
        *input_paths[:2],
        tmp_path / "output",
        "--board",
        input_paths[2],
        *options,
    )
    sources_df = Store.open(spark, str(store)).postings().select("source").distinct()
    assert sorted(row.source for row in sources_df.collect()) == ["api", "board"]
    assert "total_found|new_added|duplicates|errors" in capsys.readouterr().out


def test_findings_use_custom_report_rules(spark, new_store, tmp_path):
    store = new_store()
    rules = tmp_path / "rules.toml"
    rules.write_text(
        '[reports]\nentry_level_words = ["analyst"]\ndomains = ["SQL", "Python"]'
    )
    run_cli("findings", store.snapshot.root, tmp_path / "output", "--config", rules)
    published = Snapshot.latest(spark, str(tmp_path / "output"))
    assert {row.skill for row in published.read("domain_demand").collect()} == {
        "SQL",
        "Python",
    }
    analysts_df = select_cohort(store.postings()).filter("title ILIKE '%analyst%'")
    assert (
        published.read("entry_level_skill_bar").first().n_entry == analysts_df.count()
    )


def test_query_previews_custom_rules(spark, odd_dir, tmp_path):
    rules = tmp_path / "rules.toml"
    preview = tmp_path / "preview"
    rules.write_text(CUSTOM_RULES)
    run_cli(
        "query", "rule_change_impact", odd_dir, "--config", rules, "--write", preview
    )
    assert (
        not spark.read.parquet(str(preview))
        .filter("new_role = 'Senior Analyst'")
        .isEmpty()
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_commits_new_snapshot(spark, odd_dir, tmp_path, stream):
    run_cli("setup", tmp_path, "--in-place", "--jobs", f"{odd_dir}/jobs.parquet")
    run_cli("stream", stream, f"{odd_dir}/{STREAMS[stream]}.parquet", tmp_path)
    assert Snapshot.latest(spark, str(tmp_path)).version > 1


def test_lists_all_queries_with_descriptions(capsys):
    run_cli("queries")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())


@pytest.mark.parametrize(
    "text",
    [
        "[qualty]",
        "[quality]\nmin_wrds = 1",
        "[quality]\nmin_words = '40'",
        "[quality]\nagency_phrases = 'staffing'",
        "[reports]\ndomains = []",
        "[[roles]]\nname = 'No words'",
        "[skills]\ndbt = 'dbt'",
        "[skills]\nC = ['c(']",
    ],
)
def test_rejects_invalid_rules_file(tmp_path, text):
    (tmp_path / "rules.toml").write_text(text)
    with pytest.raises(ValueError):
        load_config(tmp_path / "rules.toml")
