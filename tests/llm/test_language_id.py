import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from jobsieve.llm import queries
from jobsieve.llm.language_id import (
    GROUP_BYTES,
    normalize_letters,
    folding_table,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from jobsieve.llm.suffix_automaton import build_automaton, count_phrases
from tests.llm.corpus import (
    EDGE_CASE_CHARS,
    create_documents_df,
    make_multilingual_documents,
    numbered,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, read_rows, collect_rows


def reference_phrase_count(text: bytes, reference: bytes) -> int:
    n_phrases = start = 0
    for end in range(1, len(text) + 1):
        if end == 1 or text[start:end] not in reference:
            n_phrases, start = n_phrases + 1, end - 1
    return n_phrases


def reference_language_predictions(
    train_rows: list[dict], rows: list[dict], reference_bytes: int
) -> list[dict]:
    def normalize(text: str | None) -> bytes:
        letter_runs = "".join(f"{run} " for run in regex.findall(r"\p{L}+", text or ""))
        return "".join(char.lower()[0] for char in letter_runs).encode()

    def build_reference(lang: str) -> bytes:
        texts = sorted(
            {
                (len(row["text"]), row["text"])
                for row in train_rows
                if row["lang"] == lang
            }
        )
        return b"".join(normalize(text) for _, text in texts)[:reference_bytes]

    def predict(text: bytes) -> dict:
        if not text:
            return {"lang_pred": "und", "score": 0.0}
        chunks = [text[start : start + 256] for start in range(0, len(text), 256)]
        phrase_counts = {
            lang: sum(reference_phrase_count(chunk, reference) for chunk in chunks)
            for lang, reference in references.items()
        }
        costs = {
            lang: phrase_counts[lang] * bits[lang] * len(bits) / sum(bits.values())
            for lang in bits
        }
        min_cost, best_lang = min((cost, lang) for lang, cost in costs.items())
        total_odds = sum(2 ** (min_cost - other_cost) for other_cost in costs.values())
        return {
            "lang_pred": best_lang,
            "score": min(len(text) / phrase_counts[best_lang] - 1, 1) / total_odds,
        }

    references = {
        lang: build_reference(lang) for lang in {row["lang"] for row in train_rows}
    }
    bits = {
        lang: math.log2(len(reference) + 256) for lang, reference in references.items()
    }
    return [
        {"doc_id": row["doc_id"], **predict(normalize(row["text"]))} for row in rows
    ]


@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=5),
)
def test_phrase_counts_match_greedy_longest_match_parsing(reference, texts):
    def count_phrases_naive(text):
        n_phrases = 0
        while text:
            match_length = max(
                size for size in range(len(text) + 1) if text[:size] in reference
            )
            text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
        return n_phrases

    automaton = build_automaton(reference.encode())
    padded_bytes = np.array(
        [list(text.encode().ljust(30, b"\0")) for text in texts], np.uint8
    ).T
    assert count_phrases(automaton, padded_bytes).tolist() == list(
        map(count_phrases_naive, texts)
    )
    assert len(automaton.targets) <= 3 * len(reference)


def test_normalization_lowercases_and_keeps_only_letters():
    table = folding_table()

    @given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1))
    def check(texts):
        letters, bounds = normalize_letters(pa.array(texts), table)
        for text, normalized in zip(
            texts, np.split(letters, bounds[1:-1]), strict=True
        ):
            letter_runs = "".join(f"{run} " for run in regex.findall(r"\p{L}+", text))
            assert normalized.tobytes().decode() == "".join(
                char.lower()[0] for char in letter_runs
            )

    check()


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        {"doc_id": 90, "text": "12 34", "lang": "digits"},
        {"doc_id": 91, "text": "ka"},
    ]
    return train_language_model(
        create_documents_df(spark, make_edge_case_documents()[:30] + invalid_rows)
    )


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_documents()
    predictions = collect_rows(
        identify_languages(create_documents_df(spark, rows), model)
    )
    assert sorted(row.lang for row in model.collect()) == ["aa", "bb", "cc"]
    assert_same_rows(
        [
            {"doc_id": row["doc_id"], "und": row["lang_pred"] == "und"}
            for row in predictions
        ],
        [
            {
                "doc_id": row["doc_id"],
                "und": not regex.search(r"\p{L}", row["text"] or ""),
            }
            for row in rows
        ],
    )
    assert all(0 <= row["score"] <= (row["lang_pred"] != "und") for row in predictions)


@pytest.mark.parametrize("group_bytes", [GROUP_BYTES, 1])
def test_predictions_and_scores_match_reference_for_any_group_size(spark, group_bytes):
    train_rows = make_edge_case_documents()[:30] + numbered(
        [generate_prose(9, 1)], "dd"
    )
    rows = make_edge_case_documents()
    trained_model = train_language_model(
        create_documents_df(spark, train_rows), reference_bytes=700
    )
    predictions_df = identify_languages(
        create_documents_df(spark, rows), trained_model, group_bytes
    )
    assert_same_rows(
        predictions_df, reference_language_predictions(train_rows, rows, 700)
    )


@pytest.mark.parametrize("group_bytes", [GROUP_BYTES, 1])
def test_breaks_ties_by_language_name(spark, group_bytes):
    df = create_documents_df(
        spark,
        [
            *numbered([generate_prose(50, 1)], "zz"),
            *numbered([generate_prose(50, 1)], "Zz"),
        ],
    )
    predictions_df = identify_languages(df, train_language_model(df), group_bytes)
    assert [row[1:] for row in predictions_df.collect()] == [("Zz", 0.5)] * 2


def test_identifies_each_of_300_languages(spark):
    train_df, test_df = (
        create_documents_df(spark, make_multilingual_documents(300, seed))
        for seed in (1, 2)
    )
    predictions_df = identify_languages(
        test_df, train_language_model(train_df), group_bytes=700_000
    )
    assert {row[0]: row[1] for row in predictions_df.collect()} == {
        n: f"l{n}" for n in range(300)
    }


def test_prediction_uses_full_text(spark, model):
    df = create_documents_df(
        spark,
        numbered([f"{generate_prose(3000, 1, 'aa')} {generate_prose(9000, 2, 'bb')}"]),
    )
    assert identify_languages(df, model).first().lang_pred == "bb"


def test_identifies_minority_language_despite_class_imbalance(spark):
    train_rows = numbered([generate_prose(500, n) for n in range(20)]) + numbered(
        [generate_prose(60, 0, "bb")], "bb"
    )
    test_df = create_documents_df(
        spark, numbered([generate_prose(12, 100 + n, "bb") for n in range(20)])
    )
    predictions_df = identify_languages(
        test_df, train_language_model(create_documents_df(spark, train_rows))
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"bb"}


def test_filter_drops_texts_with_no_known_language(spark, model):
    df = create_documents_df(
        spark,
        numbered(
            [
                generate_prose(20, 7),
                generate_prose(20, 8, "cc"),
                None,
                "123",
                "中文" * 300,
            ]
        ),
    )
    assert_same_rows(filter_by_language_score(df, model), df.filter("doc_id < 2"))


def test_filter_fills_only_missing_labels(spark, model):
    df = create_documents_df(
        spark,
        numbered([generate_prose(20, 7, "bb")], None)
        + numbered([generate_prose(20, 7)], "cc"),
    )
    assert sorted(
        row.lang for row in filter_by_language_score(df, model).collect()
    ) == ["bb", "cc"]
    assert {
        row.lang for row in filter_by_language_score(df.drop("lang"), model).collect()
    } == {"aa", "bb"}


def test_handles_empty_or_unlabelled_training_data(spark):
    df = create_documents_df(spark, numbered(["ka", "12", None], None))
    empty_model = train_language_model(create_documents_df(spark, []))
    assert empty_model.isEmpty() and train_language_model(df).isEmpty()
    assert (
        identify_languages(create_documents_df(spark, []), empty_model).collect() == []
    )
    assert {row[1:] for row in identify_languages(df, empty_model).collect()} == {
        ("und", 0.0)
    }
    assert_same_rows(filter_by_language_score(df, empty_model), df.filter("doc_id = 0"))


def test_rejects_model_too_large_for_executors(spark):
    with pytest.raises(ValueError):
        train_language_model(
            create_documents_df(spark, make_edge_case_documents()),
            reference_bytes=1 << 30,
        )


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = queries.identified_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root, tmp_path):
    rows = read_rows(data_root / "sf0.001", "documents")
    for row in rows:
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2:
            row.update(lang="wrong", source="other")
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    data_dirs = map(str, (tmp_path, data_root / "sf0.001"))
    assert_same_rows(
        *(queries.identified_languages(spark, data_dir) for data_dir in data_dirs)
    )
