"""Tests for row-level functions, with cases on both sides of each threshold."""

import random
import re
import time
from datetime import UTC, date, datetime
from hashlib import md5

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsieve.functions import dates, identity, salary, text, wording
from jobsieve.functions.skills import SkillDictionary
from jobsieve.rules import CARD_ROLES, CARD_WORK_MODES
from jobsieve.sources.dictionary import load_dictionary
from jobsieve.sources.landed import read_table
from tests.support import evaluate


@pytest.fixture
def check(spark):
    def assert_cases(expression, cases: dict, input_type=pa.string()):
        assert (
            dict(zip(cases, evaluate(spark, expression, list(cases), input_type)))
            == cases
        )

    return assert_cases


def test_strip_and_regex_use_same_whitespace_characters(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    for is_space in (
        lambda value: text.strip(value) == "",
        lambda value: text.word_count(value) == 0,
    ):
        actual = [
            char
            for char, matched in zip(characters, evaluate(spark, is_space, characters))
            if matched
        ]
        assert actual == sorted(text.WHITE_SPACE)


def test_word_count_and_text_normalization(check):
    check(text.word_count, {None: 0, " ": 0, "a\xa0b\u2003c\nd": 4, "a\u200bb": 1})
    check(
        lambda value: text.has_min_words(value, 3),
        {None: False, "abc d ": False, " a b\tc": True},
    )
    check(text.squeeze, {"\xa0A \n B\t": "a b", None: None})


def test_iso_date_returns_null_for_invalid_dates(check):
    invalid_dates = (
        "2023-02-29",
        "2024-13-01",
        "2024-02",
        "2024-02-01T00",
        "2024-02-01\n",
        "0000-01-01",
        "",
    )
    check(
        dates.iso_date,
        {"2024-2-29": date(2024, 2, 29), None: None} | dict.fromkeys(invalid_dates),
    )


def test_utc_dates_before_and_after_the_epoch(check):
    timestamps = (
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    )
    check(
        dates.utc_date, {ts: ts.date() for ts in timestamps}, pa.timestamp("us", "UTC")
    )


def test_posting_key_trims_fields_and_ignores_case_except_in_url(check):
    cases = {"u ": md5(b"abcu").hexdigest(), "U": md5(b"abcU").hexdigest(), None: None}
    check(lambda url: identity.posting_key(F.lit(" AB\xa0"), F.lit("C"), url), cases)


def test_host_extraction_and_company_name_normalization(check):
    check(
        identity.url_host, {"HTTP://A.b:80/c": "a.b", "a.b/c": "", "x://h?u=y://z": "h"}
    )
    check(
        identity.name_form,
        {
            "A-B Pvt. Ltd.": "ab",
            "Ltd Inc": "ltd",
            "Inc Labs": "inclabs",
            "Zinc": "zinc",
            "&": "",
        },
    )


def test_role_classification(check):
    check(
        wording.role_of,
        {
            "Senior Data Engineer": "Not Analyst Role",
            "MIS Manager": "Not Analyst Role",
            "Analytics Engineer": "Data/Analytics Analyst",
            "Commission Analyst": "MIS Analyst",
            "DevOps Analyst": "Operations Analyst",
            "Business Data Analyst": "Data Analyst",
            "BUSINESS ANALYST, Operations": "Business Analyst",
            "Data  Analyst": "Data/Analytics Analyst",
            "Analysis Manager": "Other Analyst",
        },
    )
    card_cases = {
        "Data Engineer": "Other Analyst",
        "Reporting Manager": "Reporting Analyst",
    }
    check(lambda title: wording.role_of(title, CARD_ROLES), card_cases)


def test_work_mode_classification(check):
    cases = {
        "hybrid, not remote": "remote",
        "from HOME": "remote",
        "Hybrid": "hybrid",
        None: "onsite",
    }
    check(lambda value: wording.work_mode_of(F.lit("Work"), value), cases)
    card_cases = cases | {"from HOME": "onsite"}
    check(
        lambda value: wording.work_mode_of(F.lit("Work"), value, CARD_WORK_MODES),
        card_cases,
    )


def test_parses_experience_from_free_text(check):
    check(
        wording.experience_in_prose,
        {
            "2 to 5 Years": (2, 5),
            "12+\xa0years": (12, 14),
            "minimum 4 years": (4, 4),
            "minimum 4 years, ideally 7–6 years": (7, 6),
            "1.5-3 years": (5, 3),
            "1-2-3 years": (2, 3),
            "refresher, 4-6 years": (0, 0),
            "2147483647+ years": (2147483647, None),
            "9" * 50_000 + " people, 1-99999999999 years": (1, None),
            "0-2 yrs": None,
            "२-५ years": None,
            None: None,
        },
    )


def test_parses_experience_from_cards(check):
    cases = {"5-10 Yrs": (5, 10), "5-10 years": (0, 0), "14 Yrs": (14, 14), "": (0, 3)}
    check(wording.experience_on_card, cases)


def test_lakh_conversion_and_salary_range_formatting(check):
    amounts = {
        267500.0: 2.68,
        267499.0: 2.67,
        1e30: 1e25,
        float("-inf"): None,
        None: None,
    }
    check(salary.lakhs, amounts, pa.float64())
    labels = {6.0: "4.5-6.0 LPA", 10.25: "4.5-10.25 LPA", 1e8: "4.5-100000000.0 LPA"}
    labels[None] = "4.5-None LPA"
    check(
        lambda high: salary.format_salary_range(F.lit(4.5), high), labels, pa.float64()
    )
    undisclosed = dict.fromkeys([0.0, None], "Not Disclosed")
    check(
        lambda low: salary.format_salary_range(low, F.lit(6.0)),
        undisclosed,
        pa.float64(),
    )


def test_parses_salary_from_cards(check):
    check(
        salary.salary_on_card,
        {
            "6-3. Lacs P.A.": (6.0, 3.0, True),
            "3,00,000": (300000.0, 300000.0, True),
            "NOT DISCLOSED.": (None, None, True),
            "Best in trade": (None, None, True),
            "5 Lacs P.A.": (None, None, False),
            "1.2.3": (None, None, False),
        },
    )


def test_skills_match_independently_in_dictionary_order(check, dictionary):
    check(
        dictionary.skills_in,
        {
            "Python and SQL Server": ["SQL", "SQL Server", "Python"],
            "MySQL": ["MySQL"],
            "CSS3": ["AWS"],
            "build a\rdashboard": ["Dashboard Development"],
            "build a\ndashboard; KPIs, excellent, R, ésql, sql_, 𝐀sql": [],
            "📊sql": ["SQL"],
            None: [],
        },
    )


def test_skill_matching_agrees_with_brute_force_regex_search(spark):
    patterns = [
        r"\bab\b",
        "a.b",
        r"b.*a\b",
        "a b",
        r".*a.c.*\bb.*.*b",
        "ab|ba",
        r"a\.b",
        "^b+$",
        r"a\\b",
        r"\b.\b",
        "a.?c",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aAbc .\n\\é", k=rng.randrange(9))) for _ in range(3000)
    ]
    dictionary = SkillDictionary.of({pattern: [pattern] for pattern in patterns})
    expected = [
        [regex for regex in patterns if re.search(regex, value.lower())]
        for value in texts
    ]
    assert evaluate(spark, dictionary.skills_in, texts) == expected


def test_wildcard_pattern_matches_in_linear_time(check, dictionary):
    start_time = time.monotonic()
    line = "build " * 300_000
    cases = {f"dashboard {line}": [], f"{line}dashboard": ["Dashboard Development"]}
    check(dictionary.skills_in, cases)
    assert time.monotonic() - start_time < 30


def test_empty_dictionary_matches_nothing_and_invalid_pattern_raises(check):
    check(SkillDictionary.of({}).skills_in, {"sql": []})
    with pytest.raises(ValueError, match="bad pattern"):
        SkillDictionary.of({"C": ["c("]})


def test_sample_dictionary_matches_default(spark, sample_dir, dictionary):
    assert (
        load_dictionary(read_table(spark, sample_dir, "skill_patterns")) == dictionary
    )
