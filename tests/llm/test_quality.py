import math
import random
import re
import unicodedata
from collections import Counter

import duckdb
import pytest

from jobsieve.llm import queries, queries_sql
from jobsieve.llm.quality import (
    assess_quality,
    filter_by_quality,
    fit_language_profiles,
)
from tests.llm.corpus import (
    create_documents_df,
    numbered,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, read_rows, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(row: dict) -> dict:
    text = row["text"] or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def jensen_shannon_distance(counts: list[int], expected: list[float]) -> float:
    def entropy(probabilities):
        return -sum(p * math.log2(p) for p in probabilities if p)

    observed = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed, expected, strict=True)]
    return math.sqrt(entropy(mixture) - (entropy(observed) + entropy(expected)) / 2)


def reference_quality_result(row: dict, profiles: list) -> dict:
    """Return the expected filter result, assuming `lang` is set and all profiles are reliable."""

    def get_character_class(character: str) -> int:
        category = unicodedata.category(character)
        is_prose_punctuation = character in ".,;:?'\"()¿…。、，" or category in (
            "Pd",
            "Pi",
            "Pf",
        )
        is_letter = category in ("Ll", "Lo", "Lm") or category[0] == "M"
        conditions = (
            not WORD_PATTERN.match(character),
            is_letter,
            category in ("Lu", "Lt"),
            category[0] == "N",
        )
        return [*conditions, is_prose_punctuation, True].index(True)

    def compute_divergences(profile) -> tuple[float, float]:
        common_counts = [word_counts[word] for word in profile.word_shares]
        frequencies = list(profile.word_shares.values())
        return (
            jensen_shannon_distance(class_counts, profile.class_shares) ** 2,
            jensen_shannon_distance(
                [*common_counts, word_counts.total() - sum(common_counts)],
                [*frequencies, 1 - sum(frequencies)],
            )
            ** 2,
        )

    if base_counts(row)["base_failed"]:
        return {"doc_id": row["doc_id"], "kept": False}
    text = row["text"]
    word_counts = Counter(WORD_PATTERN.findall(row["text"]))
    class_counts = [0] * 6
    for character, count in Counter(text).items():
        class_counts[get_character_class(character)] += count
    class_divergence, word_divergence = min(map(compute_divergences, profiles), key=sum)
    is_class_outlier = len(text) >= 80 and class_divergence > 0.12**2 + 25 / len(text)
    is_word_outlier = (
        word_counts.total() >= 40
        and word_divergence > 0.28**2 + 6 / word_counts.total()
    )
    return {"doc_id": row["doc_id"], "kept": not (is_class_outlier or is_word_outlier)}


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(create_documents_df(spark, make_edge_case_documents()))


def test_base_counts_for_edge_case_documents(spark, references):
    overlapping = [
        "a b c d e a b c d e f",
        "a a a a a a",
        "a a a a a",
        "1 2 3 4 5 6 x 2 3 4 5 6",
    ]
    rows = make_edge_case_documents() + numbered(overlapping)
    expected = list(map(base_counts, rows))
    actual = collect_rows(assess_quality(create_documents_df(spark, rows), references))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    assert all(
        (row["word_distance"] is None) == (row["n_words"] == 0) for row in actual
    )


def test_distances_match_jensen_shannon_definition(spark, references):
    text = generate_prose(200, 500, "bb") + " 42 # €"
    actual = assess_quality(
        create_documents_df(spark, numbered([text])), references
    ).first()
    profile = next(candidate for candidate in references if candidate.lang == "bb")
    categories = Counter(
        "Zs" if char.isspace() else unicodedata.category(char) for char in text[:-4]
    )
    class_counts = [
        categories["Zs"] + 2,
        categories["Ll"],
        categories["Lu"],
        categories["Nd"],
        categories["Po"],
        2,
    ]
    common_counts = [text.split().count(word) for word in profile.word_shares]
    frequencies = list(profile.word_shares.values())
    assert actual.nearest_lang == "bb"
    assert actual.class_distance == pytest.approx(
        jensen_shannon_distance(class_counts, profile.class_shares)
    )
    assert actual.word_distance == pytest.approx(
        jensen_shannon_distance(
            [*common_counts, len(text.split()) - sum(common_counts)],
            [*frequencies, 1 - sum(frequencies)],
        )
    )


def test_filter_drops_junk_and_keeps_prose_and_short_texts(spark, references):
    text = generate_prose(400, 501)
    no_common_words = " ".join(word for word in text.split() if len(word) > 2)
    valid_texts = [
        text,
        generate_prose(300, 502, "cc"),
        f"{generate_prose(40, 503)} +1 555 0100",
        "A B C D E F G H I J",
    ]
    junk_texts = [
        text.upper(),
        text.replace(" ", " | "),
        text.replace(" ", "### "),
        no_common_words,
    ]
    docs_df = create_documents_df(spark, numbered(valid_texts + junk_texts))
    assert_same_rows(
        filter_by_quality(docs_df, references),
        docs_df.where(f"doc_id < {len(valid_texts)}"),
    )


def test_sample_results_match_reference_implementation(spark, sample_dir):
    corpus_df = queries.read_corpus(spark, sample_dir)
    profiles = fit_language_profiles(corpus_df)
    expected = [
        reference_quality_result(row, profiles)
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        assess_quality(corpus_df, profiles).select("doc_id", "kept"), expected
    )


def test_filter_without_labels_keeps_rare_languages_and_drops_junk(spark):
    def generate_cjk_text(seed: int) -> str:
        characters = random.Random(seed).choices("山川日月火水木金土人", k=600)
        return "\n".join(
            "".join(characters[i : i + 40]) + "。" for i in range(0, 600, 40)
        )

    valid_texts = [generate_prose(400, seed) for seed in range(40)] + list(
        map(generate_cjk_text, range(10))
    )
    valid_texts += [
        generate_prose(400, seed, lang) for seed in range(3) for lang in ("bb", "cc")
    ]
    junk_texts = [
        generate_prose(400, 50).upper(),
        generate_prose(400, 51).replace(" ", "### "),
    ]
    unlabelled_df = create_documents_df(spark, numbered(valid_texts + junk_texts, None))
    for docs_df in (unlabelled_df, unlabelled_df.drop("lang")):
        filtered_df = filter_by_quality(docs_df, fit_language_profiles(docs_df))
        assert_same_rows(filtered_df, docs_df.where(f"doc_id < {len(valid_texts)}"))


def test_null_language_labels_drop_no_additional_sample_documents(spark, sample_dir):
    def get_retained_ids(df) -> set[int]:
        return {
            row.doc_id
            for row in filter_by_quality(df, fit_language_profiles(df)).collect()
        }

    corpus_df = queries.read_corpus(spark, sample_dir)
    assert get_retained_ids(corpus_df) <= get_retained_ids(
        corpus_df.selectExpr("doc_id", "text", "string(NULL) AS lang")
    )


def test_rare_language_results_are_unaffected_by_language_imbalance(spark):
    valid_texts = [generate_prose(400, seed, "cc") for seed in range(5)]
    rare_rows = numbered(
        [*valid_texts, generate_prose(400, 5, "cc").replace(" ", "### ")], "cc"
    )
    majority_rows = numbered(
        [generate_prose(30, seed) for seed in range(999 * len(rare_rows))]
    )

    def assess_rare_rows(training_rows: list[dict]) -> list:
        profiles = fit_language_profiles(create_documents_df(spark, training_rows))
        return sorted(
            assess_quality(create_documents_df(spark, rare_rows), profiles).collect()
        )

    actual = assess_rare_rows(rare_rows + majority_rows)
    assert [row.kept for row in actual] == [True] * len(valid_texts) + [False]
    assert {row.nearest_lang for row in actual[:-1]} == {"cc"}
    assert actual[:-1] == assess_rare_rows(rare_rows + majority_rows[:10])[:-1]


@pytest.mark.parametrize(
    "lengths", [[2000], [20] * 6], ids=["few texts", "short texts"]
)
def test_only_base_rules_apply_to_low_resource_languages(spark, lengths):
    texts = [
        generate_prose(n_words, seed, "cc") for seed, n_words in enumerate(lengths)
    ]
    low_resource_rows = numbered(
        ["short", generate_prose(200, 9, "cc").upper(), *texts], "cc"
    )
    unseen_rows = numbered(["short", generate_prose(400, 10, "bb")], "bb")
    majority_rows = numbered([generate_prose(200, seed) for seed in range(20)])
    profiles = fit_language_profiles(
        create_documents_df(spark, low_resource_rows + majority_rows)
    )
    assert [profile.lang for profile in profiles] == ["aa", "cc"]
    docs_df = create_documents_df(spark, low_resource_rows + unseen_rows)
    assert_same_rows(filter_by_quality(docs_df, profiles), docs_df.where("doc_id > 0"))


def test_profile_from_mislabelled_junk_is_not_used_for_other_documents(spark):
    junk_texts = [generate_prose(400, seed).upper() for seed in (50, 51)]
    rows = numbered([junk_texts[0], *(generate_prose(200, seed) for seed in range(20))])
    profiles = fit_language_profiles(
        create_documents_df(spark, rows + numbered(junk_texts[1:], "stray"))
    )
    labelled_df = create_documents_df(spark, rows)
    for docs_df in (labelled_df, labelled_df.drop("lang")):
        assert_same_rows(
            filter_by_quality(docs_df, profiles), docs_df.where("doc_id > 0")
        )


def test_fits_profile_for_each_of_many_languages(spark):
    rows = [
        {
            "doc_id": n,
            "text": generate_prose(40, n).replace(" ", f"{n} "),
            "lang": f"l{n}",
        }
        for n in range(600)
    ]
    corpus_df = create_documents_df(spark, rows)
    actual = (
        assess_quality(corpus_df, fit_language_profiles(corpus_df))
        .where("kept")
        .collect()
    )
    assert {row.doc_id: row.nearest_lang for row in actual} == {
        n: f"l{n}" for n in range(600)
    }


def test_only_base_rules_apply_without_profiles(spark):
    assert fit_language_profiles(create_documents_df(spark, [])) == []
    assert (
        fit_language_profiles(create_documents_df(spark, numbered([None, " "]))) == []
    )
    assert assess_quality(create_documents_df(spark, []), []).collect() == []
    docs_df = create_documents_df(
        spark, numbered(["short", generate_prose(50, 1).upper()])
    )
    assert [row.doc_id for row in filter_by_quality(docs_df, []).collect()] == [1]


def test_query_matches_sql_and_labels_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    result_df = queries.quality_by_divergence(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)

    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.BASE_QUALITY_COUNTS).to_arrow_table()
    actual = result_df.toArrow()
    assert_same_rows(
        actual.select(expected.column_names).to_pylist(), expected.to_pylist()
    )

    predictions = {
        row["doc_id"]: row["kept"]
        for row in actual.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row for row in read_rows(sample_dir, "labels") if row["doc_id"] in predictions
    ]
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]]) for row in labels
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
