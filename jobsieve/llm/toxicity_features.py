"""Extract dense features and lexicon terms for the toxicity classifier.

A term is either a normalized word followed by a space, or a prefix that matches all words with that
stem. String functions run once per distinct word in a batch.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobsieve.llm.batches import get_row_bounds, to_list_array, find_run_bounds

# Lexicon tiers, in order of increasing association with toxic texts.
UNLISTED, SUSPECT, ABUSIVE = range(3)

# Trees pick the first of equally good splits, so lead with a feature that long texts do not dilute.
FEATURES = (
    "densest_passage",
    "abusive_density",
    "suspect_density",
    "abusive_words",
    "log_words",
    "second_person_density",
    "second_person_proximity",
    "capitals_share",
    "shouted_rate",
    "punctuation_share",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_rate",
)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = """
    you your yours yourself yourselves youre u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
""".split()

# Character substitutions used to evade filters.
_LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))
_REPEATED_LETTERS_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"

_STEM_LENGTHS = range(3, 9)
_PASSAGE_WORDS = 50


class TokenizedBatch(NamedTuple):
    """The dictionary-encoded words of a batch.

    `written` holds the distinct raw words. For each word occurrence, `kinds` holds its index into
    `written` and `texts` holds the index of its source text.
    """

    written: pa.Array
    kinds: np.ndarray
    texts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    word_lists = pc.utf8_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    is_word = (np.diff(get_row_bounds(encoded.dictionary)) > 0)[word_ids]
    return TokenizedBatch(
        encoded.dictionary,
        word_ids[is_word],
        pc.list_parent_indices(word_lists).to_numpy()[is_word],
    )


def normalize_words(raw_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased, deobfuscated words and a mask of those that were obfuscated."""
    normalized = pc.utf8_trim(pc.utf8_lower(raw_words), _EDGE_PUNCTUATION)
    is_candidate = pc.or_(
        pc.invert(pc.utf8_is_alpha(normalized)),
        pc.match_substring_regex(normalized, _REPEATED_LETTERS_PATTERN),
    )
    is_obfuscated = np.array(is_candidate)
    is_obfuscated[is_obfuscated] = pc.match_substring_regex(
        normalized.filter(is_candidate), r"\pL"
    )
    deobfuscated = normalized.filter(is_obfuscated)
    for symbol, letter in _LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    deobfuscated = pc.replace_substring_regex(deobfuscated, r"\PL+", "")
    for letter in string.ascii_lowercase:
        deobfuscated = pc.replace_substring_regex(
            deobfuscated, f"{letter}{{3,}}", letter
        )
    return pc.replace_with_mask(normalized, is_obfuscated, deobfuscated), is_obfuscated


def extract_terms(normalized_words: pa.Array) -> list[pa.Array]:
    """Return an array of whole-word terms, followed by one array of prefixes per stem length."""
    whole_words = pc.binary_join_element_wise(
        normalized_words.cast(pa.string()), "", " "
    )
    return [
        whole_words,
        *(pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS),
    ]


def count_terms(texts: pa.Array, groups: np.ndarray) -> pa.RecordBatch:
    """Return the document frequency (`texts`) of each `term` within each `group`."""
    words = split_words(texts)
    terms = pa.concat_arrays(
        extract_terms(normalize_words(words.written)[0])
    ).dictionary_encode()
    word_ids, text_ids = np.divmod(
        _distinct(words.kinds.astype(np.int64) << 32 | words.texts), 1 << 32
    )
    term_ids_by_word = (
        terms.indices.to_numpy().astype(np.int64).reshape(len(_STEM_LENGTHS) + 1, -1)
    )
    term_ids, text_ids = np.divmod(
        _distinct(term_ids_by_word[:, word_ids] << 32 | text_ids), 1 << 32
    )
    packed_keys, counts = np.unique(
        term_ids << 32 | groups[text_ids], return_counts=True
    )
    return pa.record_batch(
        {
            "term": terms.dictionary.take(packed_keys >> 32),
            "group": packed_keys & 0xFFFFFFFF,
            "texts": counts,
        }
    )


class FeatureExtractor:
    """Toxicity feature extractor. `tiers` has a row per term and a column per lexicon variant."""

    def __init__(self, terms: Sequence[str], tiers: np.ndarray) -> None:
        self._terms = pa.array(terms, pa.string())
        self._tiers = np.pad(tiers, ((0, 1), (0, 0)), constant_values=UNLISTED)

    def features(self, texts: pa.Array, lexicon_variants: pa.Array) -> pa.ListArray:
        """Compute `FEATURES` for each text using its lexicon variant.

        All features are zero for a text with no words.
        """
        raw_words, word_ids, text_ids = split_words(texts)
        normalized_words, is_obfuscated = normalize_words(raw_words)
        tiers = self._tiers_of(normalized_words)[
            word_ids, lexicon_variants.to_numpy()[text_ids]
        ]
        match_positions = np.flatnonzero(tiers != UNLISTED)
        abusive_positions = match_positions[tiers[match_positions] == ABUSIVE]
        is_pronoun = np.array(pc.is_in(normalized_words, pa.array(_SECOND_PERSON)))
        pronoun_positions = np.flatnonzero(is_pronoun[word_ids])

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids[positions], minlength=len(texts))

        def sum_per_text(word_values: np.ndarray | pa.Array) -> np.ndarray:
            return np.bincount(
                text_ids, np.array(word_values, float)[word_ids], len(texts)
            )

        def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(len(texts))
            np.maximum.at(maxima, text_ids[positions], values)
            return maxima

        def offset_by_text(positions: np.ndarray) -> np.ndarray:
            """Add a large per-text offset to word positions so windows never span two texts."""
            return positions + (text_ids[positions].astype(np.int64) << 32)

        def count_matches(pattern: str) -> pa.Array:
            return pc.count_substring_regex(raw_words, pattern)

        abusive_offsets = offset_by_text(abusive_positions)
        pronoun_offsets = np.concatenate(
            [[-np.inf], offset_by_text(pronoun_positions), [np.inf]]
        )
        window_counts = np.searchsorted(
            abusive_offsets, abusive_offsets + _PASSAGE_WORDS
        ) - np.arange(len(abusive_offsets))
        next_pronoun = np.searchsorted(pronoun_offsets, abusive_offsets)
        pronoun_distance = np.minimum(
            pronoun_offsets[next_pronoun] - abusive_offsets,
            abusive_offsets - pronoun_offsets[next_pronoun - 1],
        )
        n_words = np.bincount(text_ids, minlength=len(texts))
        lengths = pc.utf8_length(raw_words).to_numpy()
        per_word = 1 / np.maximum(n_words, 1)
        per_character = 1 / np.maximum(sum_per_text(lengths), 1)
        columns = {
            "log_words": np.log1p(n_words),
            "abusive_density": count_per_text(abusive_positions) * per_word,
            "suspect_density": count_per_text(match_positions) * per_word,
            "abusive_words": count_per_text(abusive_positions),
            "densest_passage": max_per_text(abusive_positions, window_counts),
            "second_person_density": count_per_text(pronoun_positions) * per_word,
            "second_person_proximity": max_per_text(
                abusive_positions,
                (pronoun_distance < _PASSAGE_WORDS) / (1 + pronoun_distance),
            ),
            "capitals_share": sum_per_text(count_matches(r"\p{Lu}")) * per_character,
            "shouted_rate": sum_per_text(
                np.array(pc.utf8_is_upper(raw_words)) & (lengths > 2)
            )
            * per_word,
            "punctuation_share": sum_per_text(count_matches("[[:punct:]]"))
            * per_character,
            "exclamation_rate": sum_per_text(pc.count_substring(raw_words, "!"))
            * per_word,
            "obfuscation_rate": sum_per_text(is_obfuscated) * per_word,
            "obfuscated_abuse_rate": count_per_text(
                match_positions[is_obfuscated[word_ids[match_positions]]]
            )
            * per_word,
        }
        feature_matrix = np.column_stack([columns[name] for name in FEATURES])
        return to_list_array(
            feature_matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    def _tiers_of(self, normalized_words: pa.Array) -> np.ndarray:
        """Return the highest tier among each word's terms, for every lexicon variant."""
        terms = extract_terms(normalized_words)
        term_ids = (
            pc.index_in(pa.chunked_array(terms), self._terms).fill_null(-1).to_numpy()
        )
        return self._tiers[term_ids.reshape(len(terms), -1)].max(axis=0)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[find_run_bounds(sorted_values)[:-1]]
