"""Text quality rules based on repetition counts and histogram distance from a language profile.

Two histograms are compared by Jensen-Shannon distance, which ranges from 0 to 1: character classes,
and the language's common words with one extra bin for all other words. The implementation uses only
built-in Spark functions and never shuffles document text.
"""

import json
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.binding import let
from jobsieve.llm.common_words import compute_top_word_frequencies
from jobsieve.llm.texts import WHITE_SPACE, WORD, sanitize_text, split_words

# Less frequent character classes: uppercase letters, digits and prose punctuation. The remaining
# classes are whitespace, all other letters with their combining marks, and a catch-all.
_RARE_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:?'"()¿…。、，\p{Pd}\p{Pi}\p{Pf}""")
_OTHER_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SYMBOLS = "#*$%&|<>"

# Documents without a `lang` fall into mixed-language groups (blends) based on the script of their
# first letter: scripts without word spacing, other uncased scripts, and everything else.
_UNSPACED, _UNCASED, _CASED = BLENDS = ("und-unspaced", "und-uncased", "und")
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Khmer",
    "Lao",
    "Myanmar",
    "Thai",
    "Tibetan",
)

_REFERENCE_SCHEMA = "lang: string, classes: array<double>, words: map<string, double>, other_words: double"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_class_distance: float = 0.12
    max_word_distance: float = 0.28
    # Shorter documents are exempt from the distance checks because their histograms are too noisy.
    min_chars_for_classes: int = 80
    min_words_for_words: int = 40
    # Sampling noise, or a stray phone number, adds roughly constant / document length to the
    # squared distance, so the squared thresholds are relaxed by that amount.
    class_noise: float = 25.0
    word_noise: float = 6.0
    # A profile fitted on less data than this overfits its sample and misrepresents the language.
    min_reference_documents: int = 5
    min_reference_chars: int = 5000


@dataclass(frozen=True)
class LanguageProfile:
    """Typical relative frequencies of a language's character classes and most common words."""

    lang: str
    class_shares: tuple[float, ...]
    word_shares: dict[str, float]
    # Size of the sample the profile was fitted on.
    n_documents: int
    n_chars: int

    def is_reliable(self, rules: QualityRules) -> bool:
        return (
            self.n_documents >= rules.min_reference_documents
            and self.n_chars >= rules.min_reference_chars
            and any(self.class_shares)
        )


def fit_language_profiles(
    documents_df: DataFrame, n_common_words: int = 24
) -> list[LanguageProfile]:
    """Fit one profile per `lang` on all its documents, grouping unlabelled ones into `BLENDS`.

    Character class frequencies are medians across documents, which makes them robust to junk in the
    corpus. Every language with at least one word gets a profile, independent of other languages.
    """
    texts_df = documents_df.select(
        _resolve_language(documents_df).alias("lang"), sanitize_text().alias("text")
    )
    char_profiles = _compute_character_profiles(texts_df)
    word_shares = compute_top_word_frequencies(
        texts_df, sorted(char_profiles), n_common_words
    )
    return [
        LanguageProfile(lang, word_shares=word_shares[lang], **char_profiles[lang])
        for lang in sorted(char_profiles)
    ]


def assess_quality(
    documents_df: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return one row of quality metrics per input row, regardless of its id.

    Requires `doc_id` and `text`, and uses `lang` if present. The output has `doc_id` and:

    - `n_words`, `word_chars` (characters in words) and `n_symbols` (any of `#*$%&|<>`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a word n-gram that occurs at least twice in the document
    - `base_failed`: the document has too few words or too many repeated words
    - `nearest_lang`, `class_distance` and `word_distance`: the nearest of the reliable profiles and
      the profile for the document's `lang`; null if there are no candidates or no words
    - `kept`: the document passed the base rules and neither distance exceeds its threshold

    If a document's `lang` has no reliable profile, only the base rules apply, since distance from
    other languages does not indicate low quality. Word distance is ignored when `lang` is null (the
    document could be in any language) and for blends (their common words reflect only the majority
    language). Labelled documents are not compared with blends. Without a `lang` column, every
    document is assumed to match one of the reliable profiles.

    Null text is treated as empty: its counts are zero and it is rejected. Empty input returns no
    rows. Each task holds one document's words at a time, using tens of bytes per byte of text.
    """
    return documents_df.select(
        "doc_id", F.inline(F.array(_build_assessment(documents_df, profiles, rules)))
    )


def filter_by_quality(
    documents_df: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all columns unchanged."""
    return documents_df.filter(_build_assessment(documents_df, profiles, rules)["kept"])


def _resolve_language(documents_df: DataFrame) -> Column:
    first_letter = F.regexp_extract("text", r"\p{L}", 0)
    unspaced_pattern = "|".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS)
    blend = F.when(first_letter.rlike(unspaced_pattern), _UNSPACED).when(
        first_letter.rlike(r"\p{Lo}"), _UNCASED
    )
    label = F.col("lang") if "lang" in documents_df.columns else F.lit(None)
    return F.coalesce(F.make_valid_utf8(label.cast("string")), blend, F.lit(_CASED))


def _compute_character_profiles(texts_df: DataFrame) -> dict[str, dict]:
    """Compute `class_shares`, `n_documents` and `n_chars` per language, skipping blank texts."""

    def rounded_shares(text: Column) -> Column:
        # Round to thousandths so the exact median has few distinct values to count.
        shares = _char_class_frequencies(
            text, _count_word_chars(text), _extract_rare_characters(text)
        )
        return F.transform(shares, lambda share: F.rint(1000 * share))

    non_blank_df = texts_df.filter(F.col("text").rlike(WORD)).withColumn(
        "n_chars", F.length("text")
    )
    shares_df = non_blank_df.select(
        "lang",
        "n_chars",
        F.posexplode(let(F.col("text"), rounded_shares)).alias("kind", "share"),
    )
    medians_df = shares_df.groupBy("lang", "kind").agg(
        F.median("share"), F.count("*"), F.sum("n_chars")
    )
    medians_by_lang: dict[tuple[str, int, int], list[float]] = {}
    for lang, _, share, n_documents, n_chars in sorted(medians_df.collect()):
        medians_by_lang.setdefault((lang, n_documents, n_chars), []).append(share)
    return {
        lang: {
            "class_shares": tuple(share / (sum(shares) or 1) for share in shares),
            "n_documents": n_documents,
            "n_chars": n_chars,
        }
        for (lang, n_documents, n_chars), shares in medians_by_lang.items()
    }


def _build_assessment(
    documents_df: DataFrame, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    reliable = [profile for profile in profiles if profile.is_reliable(rules)]
    vocabulary = sorted({word for profile in profiles for word in profile.word_shares})
    candidates, is_comparable, is_known_lang = (
        _profiles_to_literal(reliable),
        F.lit(True),
        F.lit(True),
    )
    if "lang" in documents_df.columns:
        language = _resolve_language(documents_df)
        is_comparable = language.isin([profile.lang for profile in reliable])
        is_known_lang = ~language.isin(*BLENDS)
        monolingual = _profiles_to_literal(
            [profile for profile in reliable if profile.lang not in BLENDS]
        )
        unreliable = _profiles_to_literal(
            [profile for profile in profiles if not profile.is_reliable(rules)]
        )
        own_profile = F.get(
            unreliable, (F.array_position(unreliable["lang"], language) - 1).cast("int")
        )
        reliable_candidates = F.when(is_known_lang, monolingual).otherwise(candidates)
        candidates = F.array_compact(F.array_append(reliable_candidates, own_profile))

    def uses_word_distance(lang: Column) -> Column:
        return is_known_lang & ~lang.isin(*BLENDS)

    find_nearest = partial(
        _nearest_language, candidates, vocabulary, uses_word_distance
    )

    def tokenize(text: Column) -> Column:
        return _named_struct(
            text=text, words=split_words(text), rare=_extract_rare_characters(text)
        )

    def compute_metrics(tokenized: Column) -> Column:
        text = tokenized["text"]
        all_words = tokenized["words"]
        rare_chars = tokenized["rare"]
        return let(
            F.length(F.concat_ws("", all_words)),
            lambda word_chars: _named_struct(
                n_chars=F.length(text),
                n_words=F.size(all_words).cast("long"),
                word_chars=word_chars.cast("long"),
                n_symbols=_count_characters(rare_chars, _SYMBOLS).cast("long"),
                n_dup_lines=_count_duplicate_lines(text).cast("long"),
                n_repeat_words=_count_repeated_words(
                    all_words, rules.repeat_window
                ).cast("long"),
                nearest=F.when(
                    F.size(all_words) > 0,
                    find_nearest(
                        _char_class_frequencies(text, word_chars, rare_chars), all_words
                    ),
                ),
            ),
        )

    def apply_rules(metrics: Column) -> Column:
        n_chars = metrics["n_chars"]
        n_words = metrics["n_words"]
        nearest = metrics["nearest"]
        base_failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        class_threshold = rules.max_class_distance**2 + F.try_divide(
            F.lit(rules.class_noise), n_chars
        )
        word_threshold = rules.max_word_distance**2 + F.try_divide(
            F.lit(rules.word_noise), n_words
        )
        is_class_outlier = (n_chars >= rules.min_chars_for_classes) & (
            nearest["classes"] > class_threshold
        )
        is_word_outlier = (n_words >= rules.min_words_for_words) & (
            nearest["words"] > word_threshold
        )
        is_word_outlier &= uses_word_distance(nearest["lang"])
        is_outlier = is_comparable & F.coalesce(
            is_class_outlier | is_word_outlier, F.lit(False)
        )
        output_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return _named_struct(
            **{name: metrics[name] for name in output_fields},
            base_failed=base_failed,
            kept=~base_failed & ~is_outlier,
            nearest_lang=nearest["lang"],
            class_distance=F.sqrt(nearest["classes"]),
            word_distance=F.sqrt(nearest["words"]),
        )

    return let(let(let(sanitize_text(), tokenize), compute_metrics), apply_rules)


def _nearest_language(
    table: Column,
    vocabulary: list[str],
    words_count_for: Callable[[Column], Column],
    class_shares: Column,
    all_words: Column,
) -> Column:
    """Return the nearest profile's `lang` with its `classes` and `words` divergences.

    Profiles are ranked by total divergence, including `words` only if `words_count_for(lang)`.
    """

    def total_divergence(divergences: Column) -> Column:
        return (
            divergences["classes"]
            + words_count_for(divergences["lang"]).cast("int") * divergences["words"]
        )

    def word_shares(common_words: Column) -> Column:
        def with_share(word: Column) -> Column:
            occurrences = F.size(common_words) - F.size(
                F.array_remove(common_words, word)
            )
            return _named_struct(word=word, share=occurrences / F.size(all_words))

        return F.transform(F.array_distinct(common_words), with_share)

    def score_profile(observed: Column, profile: Column) -> Column:
        def with_expected(entry: Column) -> Column:
            return _named_struct(
                p=entry["share"], q=F.try_element_at(profile["words"], entry["word"])
            )

        def word_divergence(pairs: Column) -> Column:
            other_share = 1 - _array_sum(pairs["p"])
            expected = F.array_append(pairs["q"], profile["other_words"])
            return _jensen_shannon(F.array_append(pairs["p"], other_share), expected)

        pairs = F.filter(
            F.transform(observed["words"], with_expected), lambda x: x["q"].isNotNull()
        )
        divergences = _named_struct(
            classes=_jensen_shannon(observed["classes"], profile["classes"]),
            words=let(pairs, word_divergence),
            lang=profile["lang"],
        )
        return let(
            divergences, lambda x: _named_struct(total=total_divergence(x), found=x)
        )

    common_words = F.filter(all_words, lambda word: word.isin(vocabulary))
    histograms = _named_struct(
        classes=class_shares, words=let(common_words, word_shares)
    )
    return let(
        histograms,
        lambda observed: F.array_min(
            F.transform(table, lambda profile: score_profile(observed, profile))
        ),
    )["found"]


def _profiles_to_literal(profiles: Sequence[LanguageProfile]) -> Column:
    """Encode any number of profiles as a single array constant in the query plan."""
    entries = [
        {
            "lang": profile.lang,
            "classes": profile.class_shares,
            "words": profile.word_shares,
            "other_words": 1.0 - sum(sorted(profile.word_shares.values())),
        }
        for profile in profiles
    ]
    return F.from_json(
        F.lit(json.dumps(entries)), f"array<struct<{_REFERENCE_SCHEMA}>>"
    )


def _jensen_shannon(observed: Column, expected: Column) -> Column:
    """Compute the Jensen-Shannon divergence in bits.

    This formulation allows bins that are empty in either distribution to be omitted.
    """

    def overlap(p: Column, q: Column) -> Column:
        bits = p * F.log2(p / (p + q)) + q * F.log2(q / (p + q))
        return F.when((p > 0) & (q > 0), bits).otherwise(0.0)

    return F.greatest(
        1 + _array_sum(F.zip_with(observed, expected, overlap)) / 2, F.lit(0.0)
    )


def _char_class_frequencies(
    text: Column, word_chars: Column, rare_chars: Column
) -> Column:
    def compute_shares(stats: Column) -> Column:
        total = stats["total"]
        n_word_chars = stats["in_words"]
        rare_chars = stats["rare"]
        rare_counts = [
            _count_characters(rare_chars, char_class) for char_class in _RARE_CLASSES
        ]
        counts = [
            total - n_word_chars,
            n_word_chars - F.length(rare_chars),
            *rare_counts,
            F.length(rare_chars) - sum(rare_counts),
        ]
        return F.array(*(count / total for count in counts))

    return let(
        _named_struct(total=F.length(text), in_words=word_chars, rare=rare_chars),
        compute_shares,
    )


def _count_repeated_words(all_words: Column, window_size: int) -> Column:
    """Count the words covered by repeated windows of `window_size` words.

    Hashing narrows the search to a few candidate windows, which are then compared exactly.
    """

    def extract_window(start: Column) -> Column:
        return _named_struct(
            window=F.concat_ws(" ", F.slice(all_words, start + 1, window_size)),
            start=start,
        )

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the hash and start offset (low 32 bits) together so Spark sorts plain integers.
        packed = F.transform(
            hashes,
            lambda window_hash, start: F.shiftleft(window_hash, 32).bitwiseOR(start),
        )
        candidates = F.array_distinct(
            _filter_duplicate_keys(packed, lambda x: F.shiftright(x, 32))
        )
        windows = F.transform(
            candidates, lambda x: extract_window(x.bitwiseAND(2**31 - 1))
        )
        starts = F.sort_array(
            _filter_duplicate_keys(windows, lambda x: x["window"])["start"]
        )
        return F.when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(window_size))

        return _array_sum(F.transform(starts, count_newly_covered))

    return let(_window_hashes(all_words, window_size), count_from_hashes)


def _window_hashes(all_words: Column, window_size: int) -> Column:
    """Hash the window starting at each word by recursively combining hashes of shorter windows."""
    if window_size == 1:
        return F.transform(all_words, lambda word: F.xxhash64(word))

    def combine_hashes(hashes: Column) -> Column:
        shifted = F.slice(hashes, window_size // 2 + 1, F.size(hashes))
        return F.zip_with(hashes, shifted, lambda left, right: F.xxhash64(left, right))

    return let(
        _window_hashes(all_words, window_size - window_size // 2), combine_hashes
    )


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key is duplicated. Each appears once or twice in the result.

    The natural sort order of `values` must also order them by `key`.
    """

    def pair_if_same_key(left: Column, right: Column) -> Column:
        return F.when(key(left) == key(right), F.array(left, right))

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        pairs = F.zip_with(
            sorted_values,
            F.slice(sorted_values, 2, F.size(sorted_values)),
            pair_if_same_key,
        )
        return F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))

    return let(F.sort_array(values), find_adjacent_duplicates)


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), _count_duplicates
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _extract_rare_characters(text: Column) -> Column:
    """Strip whitespace and common letters so later regexes scan only a few percent of the text."""
    # Strip plain ASCII first, since Java matches a class of listed characters in a single step.
    remaining = F.regexp_replace(text, f"[{string.ascii_lowercase}{WHITE_SPACE}]+", "")
    return F.regexp_replace(remaining, f"[{_OTHER_LETTERS}]+", "")


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_word_chars(text: Column) -> Column:
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space))
    return F.length(text)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
