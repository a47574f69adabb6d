"""Tests for toxicity features and scoring. The abusive examples are synthetic."""

import math
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from jobsieve.llm import queries
from jobsieve.llm.toxicity import learn_toxicity, score_toxicity
from jobsieve.llm.toxicity_features import (
    ABUSIVE,
    FEATURES,
    SUSPECT,
    FeatureExtractor,
    normalize_words,
)
from tests.llm.corpus import (
    create_documents_df,
    numbered,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows

SECOND_PERSON = """
    you your yours yourself yourselves youre u ur du dich dir dein deine euch
    tu toi ton tes vous votre tú tus usted ustedes vosotros
""".split()


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def abusive_prose(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_prose(60 + seed % 50 * 4, seed).split()
    for i in rng.sample(range(60), 3):
        words[i] = "zorg" + "".join(rng.choices("bdfgx", k=3))
    return " ".join(words)


def reference_features(text: str, lexicon: dict[str, int]) -> dict[str, float]:
    def normalize_word(word: str) -> tuple[str, bool]:
        token = word.lower().strip(string.punctuation + "¡¿«»“”„‘’…")
        is_irregular = not token.isalpha() or regex.search(r"([a-z])\1\1", token)
        if not is_irregular or not any(map(str.isalpha, token)):
            return token, False
        letters = filter(
            str.isalpha, token.translate(str.maketrans("013457@$!", "oieastasi"))
        )
        return regex.sub(r"([a-z])\1\1+", r"\1", "".join(letters)), True

    def get_tier(token: str) -> int:
        return max(
            [0, *(lexicon[term] for term in lexicon if f"{token} ".startswith(term))]
        )

    if not (raw_words := text.split()):
        return dict.fromkeys(FEATURES, 0)
    tokens, is_obfuscated = zip(*map(normalize_word, raw_words))
    match_positions = [i for i, token in enumerate(tokens) if get_tier(token)]
    abusive_positions = [i for i in match_positions if get_tier(tokens[i]) == ABUSIVE]
    pronoun_positions = [i for i, token in enumerate(tokens) if token in SECOND_PERSON]
    distances = [
        abs(i - j)
        for i in abusive_positions
        for j in pronoun_positions
        if abs(i - j) < 50
    ]
    window_counts = [
        sum(i <= j < i + 50 for j in abusive_positions) for i in abusive_positions
    ]
    n, characters = len(raw_words), "".join(raw_words)
    return {
        "log_words": math.log(1 + n),
        "abusive_density": len(abusive_positions) / n,
        "suspect_density": len(match_positions) / n,
        "abusive_words": len(abusive_positions),
        "densest_passage": max(window_counts, default=0),
        "second_person_density": len(pronoun_positions) / n,
        "second_person_proximity": 1 / (1 + min(distances, default=math.inf)),
        "capitals_share": sum(map(str.isupper, characters)) / len(characters),
        "shouted_rate": sum(word.isupper() and len(word) > 2 for word in raw_words) / n,
        "punctuation_share": sum(map(characters.count, string.punctuation))
        / len(characters),
        "exclamation_rate": characters.count("!") / n,
        "obfuscation_rate": sum(is_obfuscated) / n,
        "obfuscated_abuse_rate": sum(is_obfuscated[i] for i in match_positions) / n,
    }


def test_batch_features_match_reference(data_root):
    lexicon = {
        "zorg": ABUSIVE,
        "idiot ": ABUSIVE,
        "the ": ABUSIVE,
        "que": SUSPECT,
        "ka ": SUSPECT,
    }
    texts = [row["text"] for row in read_rows(data_root / "sf0.001", "documents")]
    texts += [
        "",
        "YOU total 1diot!!",
        "du idiooot, i.d.i.o.t",
        *map(abusive_prose, range(20)),
    ]
    extractor = FeatureExtractor(
        list(lexicon), np.array([list(lexicon.values())], np.int8).T
    )
    actual = extractor.features(pa.array(texts), pa.array([0] * len(texts))).to_pylist()
    for text, values in zip(texts, actual, strict=True):
        assert dict(zip(FEATURES, values)) == pytest.approx(
            reference_features(text, lexicon)
        )


def test_normalizes_obfuscated_words():
    tokens, is_obfuscated = normalize_words(
        pa.array(["(Idiot!)", "1d10t", "i.d.i.o.t", "idiooot", "2024"])
    )
    assert tokens.to_pylist() == ["idiot"] * 4 + ["2024"]
    assert is_obfuscated.tolist() == [False, True, True, True, False]


def test_features_are_independent_of_adjacent_rows():
    extractor = FeatureExtractor(
        ["idiot ", "dim"], np.array([[ABUSIVE, 0], [SUSPECT, 0]], np.int8)
    )
    texts = pa.array(["YOU total 1diot! dimwit", "", " thank you ", "idiot", "idiot"])
    rows = extractor.features(texts, pa.array([0, 0, 0, 0, 1])).to_pylist()
    abusive, empty, polite, single_insult, other_lexicon = (
        dict(zip(FEATURES, row)) for row in rows
    )
    assert abusive == pytest.approx(
        {
            "log_words": np.log(5),
            "abusive_density": 1 / 4,
            "suspect_density": 2 / 4,
            "abusive_words": 1,
            "densest_passage": 1,
            "second_person_density": 1 / 4,
            "second_person_proximity": 1 / 3,
            "capitals_share": 3 / 20,
            "shouted_rate": 1 / 4,
            "punctuation_share": 1 / 20,
            "exclamation_rate": 1 / 4,
            "obfuscation_rate": 1 / 4,
            "obfuscated_abuse_rate": 1 / 4,
        }
    )
    assert not any(empty.values()) and polite["second_person_density"] == 1 / 2
    assert (
        single_insult["abusive_density"],
        single_insult["second_person_proximity"],
    ) == (1, 0)
    assert other_lexicon["abusive_density"] == 0


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        abusive_prose(n) if n % 4 == 0 else generate_prose(60 + n, n)
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(202)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = create_documents_df(spark, numbered([*texts, None, ""]))
    return learn_toxicity(docs_df, create_labels_df(spark, labels), n_trees=5)


def test_learns_new_stem_and_detects_it_at_any_position(spark, model):
    toxic_texts = [abusive_prose(900), abusive_prose(901).replace("zorg", "Z0RG")]
    toxic_texts.append(f"{generate_prose(20_000, 902)} {abusive_prose(903)}")
    docs_df = create_documents_df(
        spark,
        numbered(
            [*toxic_texts, generate_prose(60, 904), generate_prose(5000, 905, "bb")]
        ),
    )
    scores = [row.score for row in sorted(score_toxicity(docs_df, model).collect())]
    assert [score >= 0.5 for score in scores] == [True, True, True, False, False]


def test_scores_edge_case_documents_and_empty_input(spark, model):
    scores = score_toxicity(
        create_documents_df(spark, make_edge_case_documents()), model
    ).collect()
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[100] == dict(scores)[101]
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("marks, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, marks, score):
    docs_df = create_documents_df(spark, numbered(["one", "two"]))
    scores_df = score_toxicity(
        docs_df, learn_toxicity(docs_df, create_labels_df(spark, marks))
    )
    assert [row.score for row in scores_df.collect()] == [score, score]


def test_trains_with_one_example_per_class(spark):
    docs_df = create_documents_df(spark, numbered(["one", "two"]))
    model = learn_toxicity(
        docs_df, create_labels_df(spark, [(0, 0), (1, 1)]), n_trees=2
    )
    assert [
        row.score for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([0.5] * 2)


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual = queries.toxicity_scores(spark, data_dir).collect()
    assert len(actual) == len(read_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    assert all(row.predicted == (row.score >= 0.5) for row in actual)

    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    held_out_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    y_score, y_pred, y_true = np.array(
        [(*row[2:], labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert 2 * (y_pred @ y_true) / (y_pred.sum() + y_true.sum()) >= 0.9
    assert np.mean((y_score - y_true) ** 2) <= 0.2 * y_true.var()


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name: str, flip: int):
        (data_dir := tmp_path / name).mkdir()
        held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(80)]
        labels = [(n % 4 == 0) ^ (flip * held_out[n]) for n in range(80)]
        pq.write_table(
            pa.table({"doc_id": range(80), "toxic": labels}),
            data_dir / "labels.parquet",
        )
        pq.write_table(
            pa.Table.from_pylist(numbered(texts)), data_dir / "documents.parquet"
        )
        return queries.toxicity_scores(spark, str(data_dir))

    texts = [
        abusive_prose(n) if n % 4 == 0 else generate_prose(60 + n, n) for n in range(80)
    ]
    assert_same_rows(compute_scores("given", 0), compute_scores("flipped", 1))
