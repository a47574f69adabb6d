"""Language identification using Ziv-Merhav cross-parsing.

A text is parsed into phrases: the longest substrings that also occur in a language's reference
text. Each phrase is encoded as a reference offset or one of 256 literal bytes, so the phrase count
times the bits per phrase estimates the text's cross-entropy. The language with the lowest
normalised phrase count is predicted.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.identity import fingerprint
from jobsieve.llm.batches import (
    WorkerSingleton,
    apply_kernel,
    lengths_to_bounds,
    get_row_bounds,
    flat_bytes,
    expand_ranges,
    iter_row_slices,
    to_struct_array,
)
from jobsieve.llm.code_points import LETTER, build_class_table, from_utf8, to_utf8
from jobsieve.llm.suffix_automaton import (
    PADDING,
    Automaton,
    build_automaton,
    count_phrases,
)
from jobsieve.llm.texts import sanitize_text
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.scratch import materialize

UNDETERMINED = "und"

# Approximate memory limit for the automata of one language group. A task holds one group.
GROUP_BYTES = 64 << 20

# Upper bound on automaton bytes per byte of reference text.
_MODEL_BYTES_PER_BYTE = 36
MAX_REFERENCE_BYTES = GROUP_BYTES // _MODEL_BYTES_PER_BYTE

# Texts are parsed in full, in lanes of this length. Each lane starts a new phrase in every language.
LANE_BYTES = 256

_NORMALIZE_BATCH_BYTES = 1 << 19


def train_language_model(
    labelled: DataFrame, sample_rows: int = 200, reference_bytes: int = 96 << 10
) -> DataFrame:
    """Train and materialize a model with one automaton per `lang`, for any number of languages.

    Samples `sample_rows` texts per language by hash. The sample is deduplicated, sorted shortest
    first so that no single text dominates, and truncated to `reference_bytes`. Rows with no `lang`
    or no letters are skipped, so unlabelled input produces an empty model.
    """
    if reference_bytes > MAX_REFERENCE_BYTES:
        raise ValueError(f"reference_bytes must not exceed {MAX_REFERENCE_BYTES}")

    def train_automaton(sample: pa.Table) -> pa.Table:
        distinct_texts = sorted(
            set(sample["text"].to_pylist()), key=lambda text: (len(text), text)
        )
        letters, _ = normalize_letters(pa.array(distinct_texts), case_folding.get())
        *edges, size = build_automaton(letters[:reference_bytes].tobytes())
        model_columns = {"edges": [np.array(edges, "<i4").tobytes()], "size": [size]}
        return pa.table({"lang": sample["lang"][:1]} | model_columns)

    case_folding = WorkerSingleton(labelled.sparkSession, folding_table)
    texts = labelled.filter(_has_letter()).select(
        _language_label(labelled).alias("lang"),
        sanitize_text().alias("text"),
        (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("lot"),
    )
    texts = texts.filter(F.isnotnull("lang"))
    # Prefilter to about twice the sample size so a dominant language does not become a hot key.
    threshold = F.min("lot") + 2 * sample_rows / F.count("*")
    thresholds = materialize(texts.groupBy("lang").agg(threshold.alias("limit")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    candidates = lookup_join(texts, thresholds, ["lang"]).filter(
        F.col("lot") <= F.col("limit")
    )
    samples = (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= sample_rows)
        .groupBy("lang")
    )
    automata = samples.applyInArrow(
        train_automaton, "lang string, edges binary, size long"
    )
    return materialize(automata, rows_per_file=1)


def identify_languages(
    documents: DataFrame, model: DataFrame, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, based on `text` regardless of id.

    The score is the best language's share of the total odds, which halve with each extra phrase.
    It falls to 0 as the mean phrase length drops from two bytes to one, as with an unknown script.
    Ties are broken by language name. Null texts and texts without letters get `und` with score 0,
    as do all texts if the model is empty. Empty input returns no rows.

    The texts are scanned once per `group_bytes` of the model, which does not affect the result.
    Each text is parsed whole, using tens of bytes of memory per input byte.
    """
    predictions = _with_language(documents.select("doc_id", "text"), model, group_bytes)
    return predictions.select("row.doc_id", "lang_pred", "score")


def filter_by_language_score(
    documents: DataFrame, model: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least `min_score`, filling a missing `lang` with the prediction.

    All other values are unchanged. If the model is empty, the score filter is skipped and every row
    containing a letter is kept.
    """
    if min_score <= 0:
        raise ValueError("min_score must be above the 0 that undetermined texts get")
    if model.isEmpty():
        return documents.filter(_has_letter())
    predictions = _with_language(
        documents.withColumn("lang", _language_label(documents)), model, GROUP_BYTES
    )
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return (
        predictions.filter(F.col("score") >= min_score)
        .select(labelled_row.alias("row"))
        .select("row.*")
    )


def folding_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lower case and all else to a space."""
    classes = build_class_table()
    letters = np.flatnonzero(classes == LETTER)
    table = np.full(len(classes), ord(" "), np.uint32)
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table


def normalize_letters(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lower-case, space-terminated letter runs. Return bytes and row bounds."""
    data, bounds = flat_bytes(texts)
    ends = bounds[1:] + np.arange(len(texts))
    code_points, byte_bounds = from_utf8(np.insert(data, bounds[1:], ord(" ")))
    folded = table.take(code_points)
    is_letter = folded != ord(" ")
    retained_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    letters = to_utf8(folded[retained_indices])
    letter_bounds = np.flatnonzero(np.append(letters & 0xC0 != 0x80, True))
    end_indices = np.searchsorted(
        retained_indices, np.searchsorted(byte_bounds, ends), "right"
    )
    return letters, np.append(0, letter_bounds[end_indices])


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _language_label(documents: DataFrame) -> Column:
    return (F.col("lang") if "lang" in documents.columns else F.lit(None)).cast(
        "string"
    )


def _with_language(
    documents: DataFrame, model: DataFrame, group_bytes: int
) -> DataFrame:
    """Return each input row as a `row` struct, with its `lang_pred` and `score`."""
    row = F.struct("*").alias("row")
    prediction_cols = _best_language_per_group(model, group_bytes)
    if len(prediction_cols) == 1:
        score = (F.col("best.fit") / F.col("best.odds")).alias("score")
        classified = documents.select(row, prediction_cols[0].alias("best"))
        return classified.select("row", "best.lang_pred", score)

    # Identical texts have identical predictions, which are deduplicated map-side.
    join_key = fingerprint(sanitize_text()).alias("key")
    best = F.col("best")
    group_predictions = reduce(
        lambda left, right: left.union(right),
        (
            documents.select(join_key, column.alias("winner"))
            for column in prediction_cols
        ),
    )
    candidates = group_predictions.groupBy("key").agg(
        F.sort_array(F.collect_set("winner")).alias("winners")
    )
    odds = F.aggregate(
        "winners",
        F.lit(0.0),
        lambda acc, x: acc + x["odds"] * 2 ** (best["cost"] - x["cost"]),
    )
    predictions = candidates.withColumn("best", F.col("winners")[0]).select(
        "key", "best.lang_pred", (best["fit"] / odds).alias("score")
    )
    return lookup_join(
        documents.select(row, join_key), materialize(predictions), ["key"]
    )


def _best_language_per_group(model: DataFrame, group_bytes: int) -> list[Column]:
    """Return one column per language group that predicts a text's best language in that group."""
    bits = F.log2(F.col("size") + 256).alias("bits")
    offset = F.sum("size").over(Window.orderBy("lang")) - F.col("size")
    groups = (
        model.select("lang", "size", bits)
        .coalesce(1)
        .withColumn("group", F.floor(_MODEL_BYTES_PER_BYTE * offset / group_bytes))
        .withColumn("mean_bits", F.avg("bits").over(Window.partitionBy()))
        .groupBy("group", "mean_bits")
        .agg(F.min("lang"), F.max("lang"))
    )

    def predict(languages: list[tuple]) -> Column:
        identifier = WorkerSingleton(model.sparkSession, _LanguageIdentifier, languages)
        schema = "cost double, lang_pred string, fit double, odds double"
        return apply_kernel(
            lambda texts: identifier.get().identify(texts), schema, sanitize_text()
        )

    def collect_group(mean_bits: float, first_lang: str, last_lang: str) -> list[tuple]:
        group_model = model.filter(F.col("lang").between(first_lang, last_lang))
        return sorted(
            map(
                tuple,
                group_model.select("lang", "edges", "size", bits / mean_bits).collect(),
            )
        )

    return [predict(collect_group(*group[1:])) for group in groups.collect()] or [
        predict([])
    ]


class _LanguageIdentifier:
    """Classifier built from one (name, edges, size, relative phrase cost) tuple per language."""

    def __init__(self, languages: list[tuple]) -> None:
        self._names = pa.array([*(name for name, *_ in languages), UNDETERMINED])
        self._automata = [
            (Automaton(*np.frombuffer(edges, "<i4").reshape(3, -1), size), phrase_cost)
            for _, edges, size, phrase_cost in languages
        ]
        self._folding = folding_table()

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language. `odds` sums over all languages, with the best scaled to 1."""
        chunks = [
            self._lanes(texts[rows])
            for rows in iter_row_slices(get_row_bounds(texts), _NORMALIZE_BATCH_BYTES)
        ]
        lanes, sizes = (np.concatenate(arrays) for arrays in zip(*chunks))
        lanes = lanes.T.copy()
        lane_bounds = lengths_to_bounds(-(-sizes // LANE_BYTES))
        best_lang = np.full(len(texts), len(self._automata))
        best_n_phrases = np.ones(len(texts))
        cost = np.full(len(texts), np.inf)
        odds = np.zeros(len(texts))
        for lang_index, (automaton, phrase_cost) in enumerate(self._automata):
            n_phrases = np.diff(
                lengths_to_bounds(count_phrases(automaton, lanes))[lane_bounds]
            )
            is_better = (n_phrases * phrase_cost < cost) & (sizes > 0)
            min_cost = np.minimum(n_phrases * phrase_cost, cost)
            odds = odds * np.exp2(min_cost - cost) + np.exp2(
                min_cost - n_phrases * phrase_cost
            )
            best_lang[is_better], best_n_phrases[is_better], cost = (
                lang_index,
                n_phrases[is_better],
                min_cost,
            )
        is_identified = best_lang < len(self._automata)
        return to_struct_array(
            cost=np.where(is_identified, cost, 0),
            lang_pred=self._names.take(best_lang),
            fit=np.where(is_identified, np.minimum(sizes / best_n_phrases - 1, 1), 0),
            odds=np.where(is_identified, odds, 1),
        )

    def _lanes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised texts as one padded row per lane, and each text's byte length."""
        letters, bounds = normalize_letters(texts, self._folding)
        sizes = np.diff(bounds)
        lane_bounds = lengths_to_bounds(-(-sizes // LANE_BYTES))
        padded = np.full(lane_bounds[-1] * LANE_BYTES, PADDING, np.uint8)
        padded[expand_ranges(lane_bounds[:-1] * LANE_BYTES, sizes)] = letters
        return padded.reshape(-1, LANE_BYTES), sizes
