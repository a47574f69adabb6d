"""Verify that models beat naive baselines on the holdout set and never train on it."""

import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsieve.learning import (
    classifiers,
    dictionary_terms,
    ecosystems,
    hidden_skills,
    salary,
)
from jobsieve.operators.cohort import build_market
from jobsieve.queries import learned, market
from jobsieve.sources.landed import read_table
from tests.support import assert_same_rows, make_posting, table

QUERIES = [
    learned.learn_skill_ecosystems,
    learned.learn_role_from_description,
    learned.learn_spam_score,
    learned.learn_undisclosed_salary,
    learned.learn_hidden_skills,
    learned.suggest_dictionary_terms,
]


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def split(predictions) -> tuple[pd.DataFrame, pd.DataFrame]:
    labelled = predictions.where("label IS NOT NULL").toArrow().to_pandas()
    return labelled[~labelled.is_holdout], labelled[labelled.is_holdout]


def test_role_classifier_beats_majority_class_baseline(spark, large_dir):
    training, holdout = split(learned.learn_role_from_description(spark, large_dir))
    baseline_accuracy = (holdout.label == training.label.mode()[0]).mean()
    assert (holdout.label == holdout.predicted_role).mean() >= baseline_accuracy + 0.4
    assert holdout.confidence.between(0, 1).all()


def test_spam_scores_meet_auc_threshold(spark, large_dir):
    _, holdout = split(learned.learn_spam_score(spark, large_dir))
    n_spam = holdout.label.sum()
    mean_rank = holdout.spam_score.rank()[holdout.label].mean()
    assert (mean_rank - (n_spam + 1) / 2) / (len(holdout) - n_spam) >= 0.85
    assert holdout.spam_score.between(0, 1).all()


def test_salary_model_beats_median_baseline(spark, large_dir):
    training, holdout = split(learned.learn_undisclosed_salary(spark, large_dir))
    baseline_mae = (holdout.label - training.label.median()).abs().mean()
    assert (holdout.label - holdout.estimate).abs().mean() <= 0.5 * baseline_mae


def test_hidden_skill_model_beats_most_frequent_baseline(spark, large_dir, dictionary):
    texts = read_table(spark, large_dir, "jobs").select("job_id", "description_full")
    hidden = F.array_except(dictionary.skills_in("description_full"), "snippet_skills")
    result = (
        learned.learn_hidden_skills(spark, large_dir)
        .where("has_label")
        .join(texts, "job_id")
    )
    rows = result.withColumn("hidden", hidden).collect()
    counts = Counter(
        skill for row in rows if not row.is_holdout for skill in row.hidden
    )
    holdout = [row for row in rows if row.is_holdout]
    baseline_hits = sum(
        next(
            skill
            for skill, _ in counts.most_common()
            if skill not in row.snippet_skills
        )
        in row.hidden
        for row in holdout
    )
    assert (
        sum(row.predicted_skill in row.hidden for row in holdout) > 1.25 * baseline_hits
    )
    assert all(
        row.predicted_skill not in row.snippet_skills and 0 <= row.probability <= 1
        for row in rows
    )


def test_ecosystem_clusters_explain_skill_variance(spark, sample_dir):
    clusters = (
        learned.learn_skill_ecosystems(spark, sample_dir).toPandas().set_index("job_id")
    )
    tags = market.cohort_tags(spark, sample_dir).toPandas()
    vectors = pd.crosstab(tags.job_id, tags.skill)
    sq_errors = (vectors - vectors.groupby(clusters.ecosystem).transform("mean")) ** 2
    assert (
        sq_errors.to_numpy().sum()
        <= 0.85 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    assert sorted(clusters.index) == list(vectors.index) and set(
        clusters.ecosystem
    ) == set(range(5))
    for cluster_id, counts in vectors.groupby(clusters.ecosystem).sum().iterrows():
        top_skills = tuple(
            sorted(counts.index, key=lambda skill: (-counts[skill], skill))[:3]
        )
        assert set(
            map(tuple, clusters.top_skills[clusters.ecosystem == cluster_id])
        ) == {top_skills}


@pytest.mark.parametrize(
    "column, other",
    [
        ("title_normalized", "X"),
        ("data_quality_flag", "likely_spam"),
        ("salary_min", 199.0),
        ("description_full", "jira"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_dir, dictionary, column, other
):
    jobs = read_table(spark, odd_dir, "jobs")
    tags = read_table(spark, odd_dir, "job_skills")
    predict = {
        "title_normalized": classifiers.predict_roles,
        "data_quality_flag": classifiers.score_spam,
        "salary_min": lambda df: salary.estimate_salaries(build_market(df, tags)),
        "description_full": lambda df: hidden_skills.predict_hidden_skills(
            df, dictionary
        ),
    }[column]
    altered = jobs.withColumn(
        column, F.when(jobs.id % 5 == 0, other).otherwise(jobs[column])
    )
    before, after = (predict(df).drop("label", "has_label") for df in (jobs, altered))
    assert before.dropna().count() == before.count() > 0
    assert_same_rows(before, after)


@pytest.mark.parametrize(
    "number, expected",
    [
        (5, [None, 0.0, None, None]),
        (1, ["Data Analyst", 0.0, pytest.approx(4.0), "JIRA"]),
    ],
    ids=["no training row", "one training row"],
)
def test_models_handle_zero_or_one_training_row(spark, dictionary, number, expected):
    jobs = table(
        spark, "jobs", [make_posting(number, salary_min=4.0, description_full="jira")]
    )
    tags = table(
        spark,
        "job_skills",
        [{"job_id": make_posting(number)["job_id"], "skill": "SQL"}],
    )
    assert expected == [
        classifiers.predict_roles(jobs).first().predicted_role,
        classifiers.score_spam(jobs).first().spam_score,
        salary.estimate_salaries(build_market(jobs, tags)).first().estimate,
        hidden_skills.predict_hidden_skills(jobs, dictionary).first().predicted_skill,
    ]
    assert ecosystems.cluster_skill_ecosystems(build_market(jobs, tags)).first()[
        -2:
    ] == (0, ["SQL"])


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_suggests_only_terms_listed_next_to_known_skills(spark, dictionary):
    text = "Must have: SQL, Quillgrid, Power-BI, Tableau, C++ and Jira. Free tea, cake and fun."
    jobs = table(
        spark,
        "jobs",
        [make_posting(number, description_raw=text) for number in range(5)],
    )
    suggestions = {
        row.term: row
        for row in dictionary_terms.suggest_terms(jobs, dictionary).collect()
    }
    assert {
        term: (row.kind, row.related_skill) for term, row in suggestions.items()
    } == {
        "quillgrid": ("new_skill", "SQL"),
        "power-bi": ("spelling", "Power BI"),
        "c++": ("new_skill", "JIRA"),
    }
    assert all(
        re.findall(row.pattern, text.lower()) == [term]
        for term, row in suggestions.items()
    )


@pytest.mark.parametrize(
    "text",
    [
        "You have hands-on experience with Quillgrid, SQL",
        "SQL, Quillgrid is a very welcome plus",
        "SQL, a few years of daily work in Quillgrid for our reports, Tableau",
    ],
)
def test_suggests_tool_inside_long_list_item(spark, dictionary, text):
    jobs = table(
        spark,
        "jobs",
        [make_posting(number, description_raw=text) for number in range(5)],
    )
    suggestions = dictionary_terms.suggest_terms(jobs, dictionary).collect()
    assert "quillgrid" in {row.term for row in suggestions}


def test_does_not_suggest_reposted_typos_or_partial_names(spark, dictionary):
    reposts = [
        make_posting(n, company="One", description_raw="SQL, teh, Tableau")
        for n in range(9)
    ]
    compound_name_rows = [
        make_posting(n, description_raw="Jira, PL/SQL, Tableau") for n in range(10, 19)
    ]
    jobs = table(spark, "jobs", reposts + compound_name_rows)
    assert dictionary_terms.suggest_terms(jobs, dictionary).isEmpty()


def test_rare_company_affects_salary_estimate_at_high_cardinality(spark):
    def make_job(number, company, salary_min):
        return make_posting(
            number, title="Analyst", company=company, salary_min=salary_min
        )

    typical = [make_job(n, f"Firm {n // 4}", 4.0 + n % 3) for n in range(10_000)]
    rare = [make_job(10_001, "Rare", 40.0), make_job(10_002, "Rare", None)]
    market = build_market(
        table(spark, "jobs", typical + rare), table(spark, "job_skills", [])
    )
    estimates = dict(
        salary.estimate_salaries(market).select("job_id", "estimate").collect()
    )
    assert estimates["job10002"] > 2 * estimates["job0001"]


def test_predict_roles_raises_on_too_many_labels(spark):
    jobs = table(
        spark,
        "jobs",
        [make_posting(n, title_normalized=f"Role {n}") for n in range(100)],
    )
    with pytest.raises(ValueError, match="n_buckets"):
        classifiers.predict_roles(jobs)
    assert classifiers.predict_roles(jobs, n_buckets=2**14).count() == 100
