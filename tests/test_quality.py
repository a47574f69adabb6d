from jobsieve.operators.quality import assign_flags
from jobsieve.rules import QualityRules
from tests.support import TODAY, make_posting, table, make_words

TWO_PHRASES = "Immediate joiner. Multiple openings. "

CASES = [
    ({"description_raw": make_words(40)}, "clean"),
    ({"description_raw": make_words(39)}, "vague"),
    ({"description_raw": None}, "vague"),
    ({"description_raw": TWO_PHRASES + make_words(75)}, "vague"),
    ({"description_raw": TWO_PHRASES + make_words(76)}, "clean"),
    ({"description_raw": "immediate joiner " * 2 + make_words(50)}, "clean"),
    ({"date_posted": "2024-1-1"}, "clean"),
    ({"date_posted": "2023-12-31"}, "stale"),
    ({"date_posted": "2023-02-30"}, "clean"),
    ({"date_posted": "2020-01-01", "description_raw": "short"}, "vague"),
    ({"title": " Require\xa0an Analyst", "description_raw": "short"}, "likely_spam"),
    ({"title": "Required Analyst"}, "clean"),
    ({"title": "Now hiring for BI"}, "clean"),
    ({"company": "Acme STAFFING"}, "likely_spam"),
    ({"company": None, "data_quality_flag": "stale"}, "clean"),
]


def compute_flags(spark, rows, rules=QualityRules()):
    flagged = assign_flags(table(spark, "jobs", rows), TODAY, rules)
    return [row.data_quality_flag for row in flagged.orderBy("id").collect()]


def test_each_rule_at_its_threshold(spark):
    rows = [
        make_posting(number, **overrides) for number, (overrides, _) in enumerate(CASES)
    ]
    assert compute_flags(spark, rows) == [flag for _, flag in CASES]


def test_eight_identical_titles_flag_all_company_postings_as_spam(spark):
    titles = ["Other title", *["Analyst"] * 7, " ANALYST\t"]
    rows = [
        make_posting(number, company=None, title=title)
        for number, title in enumerate(titles)
    ]
    assert compute_flags(spark, rows[:-1]) == ["clean"] * 8
    assert compute_flags(spark, rows + [make_posting(99)]) == ["likely_spam"] * 9 + [
        "clean"
    ]


def test_rules_can_be_disabled(spark):
    rules = QualityRules(
        min_words=0, agency_phrases=(), stock_phrases=(), title_templates=()
    )
    row = make_posting(
        1, title="Urgently hiring", company="Talent", description_raw=TWO_PHRASES
    )
    assert compute_flags(spark, [row], rules) == ["clean"]
