"""Test study history replay against worked examples and per-day validation and reporting."""

from collections import Counter
from datetime import date, timedelta

from jobsieve.cli import main
from jobsieve.operators.cohort import build_market
from jobsieve.operators.quality import assign_flags
from jobsieve.operators.study_history import flag_spans
from jobsieve.plans.setup import setup_store
from jobsieve.queries import market, market_sql
from jobsieve.sources.landed import read_table
from jobsieve.sources.schemas import POSTINGS, TAGS
from jobsieve.sources.snapshots import Snapshot
from jobsieve.sources.store import conform_to_schema
from tests.support import (
    assert_same_rows,
    make_posting,
    collect_rows,
    run_sql,
    stop_at_commit,
    table,
)
from tests.test_sensitivity import reference_subjects, reference_finding_value


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def test_postings_become_stale_and_eighth_identical_title_flags_company_as_spam(spark):
    shared_fields = {"company": None, "date_posted": None}
    jobs = [
        make_posting(
            n, title=" Same" + " " * n, date_scraped=day(10 * n), **shared_fields
        )
        for n in range(9)
    ]
    jobs += [
        make_posting(10, company=None, date_scraped=day(0), date_posted="2024-1-1"),
        make_posting(11, company=None, date_scraped=day(5), description_raw="short"),
        make_posting(12, date_scraped=day(5), date_posted="0001-01-01"),
        make_posting(13, date_scraped=day(5), date_posted="9999-12-31"),
        make_posting(14, date_scraped=day(5), company="Any Staffing"),
    ]
    spans_df = flag_spans(table(spark, POSTINGS, jobs)).filter("id > 5")
    assert sorted(
        spans_df.select("id", "start", "stop", "data_quality_flag").collect()
    ) == [
        (6, day(60), day(70), "clean"),
        (6, day(70), date.max, "likely_spam"),
        (7, day(70), date.max, "likely_spam"),
        (8, day(80), date.max, "likely_spam"),
        (10, day(0), day(61), "clean"),
        (10, day(61), day(70), "stale"),
        (10, day(70), date.max, "likely_spam"),
        (11, day(5), day(70), "vague"),
        (11, day(70), date.max, "likely_spam"),
        (12, day(5), date.max, "stale"),
        (13, day(5), date.max, "clean"),
        (14, day(5), date.max, "likely_spam"),
    ]


def test_daily_history_matches_point_in_time_study(spark, sample_dir):
    history = collect_rows(market.replay_study_history(spark, sample_dir))
    postings_df, tags_df = (
        read_table(spark, sample_dir, name) for name in (POSTINGS, TAGS)
    )
    days = sorted({row["day"] for row in history})
    for as_of in (days[0], days[len(days) // 2], days[-1]):
        flagged_df = assign_flags(
            postings_df.filter(postings_df.date_scraped <= as_of), as_of
        )
        flag_counts = Counter(
            flag for (flag,) in flagged_df.select("data_quality_flag").collect()
        )
        rows = collect_rows(
            build_market(flagged_df, tags_df).select(
                "company", "role", "skills", "is_entry"
            )
        )
        for row in rows:
            row["group"] = "entry_level" if row["is_entry"] else "rest"
        metrics = {
            (0, flag): flag_counts[flag]
            for flag in ("likely_spam", "vague", "stale", "clean")
        }
        metrics |= {
            key: reference_finding_value(rows, *key) for key in reference_subjects(rows)
        }
        expected = [
            {
                "day": as_of,
                "finding": finding,
                "subject": subject,
                "value": float(value),
            }
            for (finding, subject), value in metrics.items()
        ]
        assert_same_rows([row for row in history if row["day"] == as_of], expected)


def test_replay_after_late_postings_and_failed_commit_matches_single_run(
    spark, odd_dir, tmp_path
):
    postings_df, tags_df = (
        read_table(spark, odd_dir, name) for name in (POSTINGS, TAGS)
    )
    root = str(tmp_path / "store")
    output = str(tmp_path / "history")
    store = setup_store(
        spark, root, {POSTINGS: postings_df.filter("id % 3 > 0"), TAGS: tags_df}
    )
    main(["replay", root, output])
    store = store.commit(
        append={POSTINGS: conform_to_schema(postings_df.filter("id % 3 = 0"), POSTINGS)}
    )
    with stop_at_commit():
        main(["replay", root, output])
    main(["replay", root, output])
    expected = run_sql(market_sql.REPLAY_STUDY_HISTORY, odd_dir).to_pylist()
    assert_same_rows(Snapshot.latest(spark, output).read("study_history"), expected)
    assert store.latest() == store
