"""Text-processing column expressions that use only Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    # Splitting on a single literal character is several times faster than matching `WORD`.
    for space in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_ngrams(words: Column, size: int) -> Column:
    """Return all space-joined n-grams of `size` words.

    An array shorter than `size` yields a single n-gram, and an empty array yields none.
    """
    n_ngrams = F.least(F.size(words), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(
        F.array_repeat(F.lit(0), n_ngrams),
        lambda _, start: F.concat_ws(
            " ", *(F.get(words, start + i) for i in range(size))
        ),
    )
