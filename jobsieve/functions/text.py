"""String helpers that support Unicode whitespace, since Spark's defaults handle only ASCII."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.rules import LabelRule

# All characters with the Unicode White_Space property; equivalent to `(?U)\s` in a Spark regex.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Whitespace counts as content."""
    return coalesce_empty(text) != ""


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and strip leading and trailing whitespace."""
    return F.lower(strip(text))


def squeeze(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def word_count(text: Column | str) -> Column:
    return F.size(F.array_remove(F.split(coalesce_empty(text), r"(?U)\s"), ""))


def has_min_words(text: Column | str, min_words: int) -> Column:
    """Check `word_count(text) >= min_words` without materializing the word array."""
    return coalesce_empty(text).rlike(rf"(?U)\A(?:\s*+\S++){{{min_words}}}+")


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(phrase) for phrase in phrases), F.lit(False))


def count_matching_phrases(text: Column, phrases: Iterable[str]) -> Column:
    """Count the phrases that occur in the text, ignoring repeat occurrences."""
    return reduce(
        add, (text.contains(phrase).cast("int") for phrase in phrases), F.lit(0)
    )


def first_matching_label(
    text: Column | str, rules: Sequence[LabelRule], default: str
) -> Column:
    """Return the name of the first rule that matches the lowercased text, or `default`."""
    lowered = F.lower(text)
    cases = [
        F.when(
            contains_any(lowered, rule.any_of) & ~contains_any(lowered, rule.unless),
            rule.name,
        )
        for rule in rules
    ]
    return F.coalesce(*cases, F.lit(default))
