import random
from collections import Counter

import pytest

from jobsieve.llm import common_words
from jobsieve.llm.common_words import compute_top_word_frequencies

TEXTS_SCHEMA = "lang string, text string"


def reference_word_shares(
    rows: list[tuple], lang: str, n_words: int
) -> dict[str, float]:
    counts = Counter(
        word
        for row_lang, text in rows
        if row_lang == lang
        for word in (text or "").split()
    )
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:n_words]
    return {word: counts[word] / counts.total() for word in top_words}


@pytest.mark.parametrize("buckets", [1, 32, 4096])
def test_frequencies_match_reference_for_any_bucket_count(spark, monkeypatch, buckets):
    monkeypatch.setattr(common_words, "BUCKETS", buckets)
    rng = random.Random(buckets)
    vocabulary = [f"w{rank}" for rank in range(2000)]
    zipf_weights = [1 / (rank + 1) for rank in range(2000)]
    rows = [
        *(
            ("steep", " ".join(rng.choices(vocabulary, zipf_weights, k=300)))
            for _ in range(40)
        ),
        *(("flat", " ".join(rng.choices(vocabulary, k=300))) for _ in range(40)),
        ("tied", "\t".join(vocabulary)),
        ("few", "b a\n b"),
        ("blank", " "),
        ("blank", None),
        ("unwanted", "w7 " * 5000),
        (None, "w8 " * 5000),
    ]
    languages = ["steep", "flat", "tied", "few", "blank", "absent"]
    actual = compute_top_word_frequencies(
        spark.createDataFrame(rows, TEXTS_SCHEMA), languages, 3
    )
    assert actual == {lang: reference_word_shares(rows, lang, 3) for lang in languages}


def test_handles_no_languages_zero_words_and_empty_input(spark):
    df = spark.createDataFrame([("aa", "one two")], TEXTS_SCHEMA)
    assert compute_top_word_frequencies(df, [], 3) == {}
    assert compute_top_word_frequencies(df, ["aa"], 0) == {"aa": {}}
    assert compute_top_word_frequencies(df.limit(0), ["aa"], 3) == {"aa": {}}
