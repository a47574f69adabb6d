"""Strictly typed accessors for JSON stored as VARIANT.

Missing keys (SQL null) remain distinguishable from JSON nulls (a variant value).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.functions.binding import let
from jobsieve.functions.text import strip

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def get_json_field(text: Column, key: str, data_type: str = "variant") -> Column:
    """Extract a top-level field as `data_type`; null if absent, mistyped or the JSON is invalid.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    inside a two-element array, followed by its own hash as a sentinel the input cannot forge.
    """

    def extract_field(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & (as_string(F.get(elements, 1)) == sentinel)
        return F.when(
            is_valid, F.try_variant_get(F.get(elements, 0), f"$.{key}", data_type)
        )

    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return let(F.try_variant_get(wrapped, "$", "array<variant>"), extract_field)


def as_object(value: Column, *keys: str) -> Column:
    """Return a struct with one variant field per key, or null if the value is not an object."""
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    return F.try_variant_get(value, "$", f"struct<{fields}>")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def as_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to double. Return null for any other value."""
    text = strip(F.try_variant_get(value, "$", "string"))
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def as_string_or_default(value: Column, default: str) -> Column:
    """Like `as_string`, but fall back to `default` only when the key is missing."""
    return F.when(value.isNull(), default).otherwise(as_string(value))
