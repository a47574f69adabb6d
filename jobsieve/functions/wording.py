"""Extract role, work mode and required experience from job posting text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.functions.text import contains_any, first_matching_label, coalesce_empty
from jobsieve.rules import (
    ENTRY_LEVEL_WORDS,
    ONSITE,
    OTHER_ANALYST,
    ROLES,
    WORK_MODES,
    LabelRule,
)

# Patterns for years of experience. Numbers match only from their first digit and use possessive
# quantifiers to prevent backtracking, so long digit sequences take linear time.
_NO_EXPERIENCE_IN_PROSE = ("fresher", "fresh graduate", "entry level")
_NO_EXPERIENCE_ON_CARD = ("fresher", "0 year")
_NUMBER = r"([0-9](?<![0-9]{2})[0-9]*+)"
_RANGE = rf"(?U){_NUMBER}\s*+[-–to]++\s*+{_NUMBER}"
_RANGE_OF_YEARS = rf"{_RANGE}\s*+year"
_YEARS_OR_MORE = rf"(?U){_NUMBER}\s*+\+\s*+year"
_MINIMUM_YEARS = rf"(?U)minimum\s*+{_NUMBER}\s*+year"

# '3+ years' is parsed as 3 to 5; a job card with no stated years defaults to 0 to 3.
_OPEN_RANGE_WIDTH = 2
_CARD_DEFAULT_YEARS = (0, 3)


def role_of(title: Column | str, roles: Sequence[LabelRule] = ROLES) -> Column:
    return first_matching_label(title, roles, OTHER_ANALYST)


def is_entry_level(
    title: Column | str, keywords: Sequence[str] = ENTRY_LEVEL_WORDS
) -> Column:
    return contains_any(F.lower(coalesce_empty(title)), keywords)


def work_mode_of(
    title: Column | str,
    description: Column | str,
    modes: Sequence[LabelRule] = WORK_MODES,
) -> Column:
    return first_matching_label(F.concat_ws(" ", title, description), modes, ONSITE)


def experience_in_prose(description: Column | str) -> Column:
    """Parse years of experience from free text into a `min`/`max` struct, or null if not stated.

    If several patterns match, pattern precedence decides, regardless of position in the text.
    """
    text = F.lower(description)
    open_ended = _extract_int(text, _YEARS_OR_MORE)
    min_years = _extract_int(text, _MINIMUM_YEARS)
    return (
        F.when(contains_any(text, _NO_EXPERIENCE_IN_PROSE), _year_range_struct(0, 0))
        .when(~text.contains("year"), None)
        .when(text.rlike(_RANGE_OF_YEARS), _extract_year_range(text, _RANGE_OF_YEARS))
        .when(
            text.rlike(_YEARS_OR_MORE),
            _year_range_struct(
                open_ended, F.try_add(open_ended, F.lit(_OPEN_RANGE_WIDTH))
            ),
        )
        .when(text.rlike(_MINIMUM_YEARS), _year_range_struct(min_years, min_years))
    )


def experience_on_card(field: Column | str) -> Column:
    """Parse the experience field of a job-board card into a struct of `min` and `max` years."""
    text = F.lower(field)
    years = _extract_int(text, _NUMBER)
    return (
        F.when(contains_any(text, _NO_EXPERIENCE_ON_CARD), _year_range_struct(0, 0))
        .when(text.rlike(_RANGE), _extract_year_range(text, _RANGE))
        .when(text.rlike(_NUMBER), _year_range_struct(years, years))
        .otherwise(_year_range_struct(*_CARD_DEFAULT_YEARS))
    )


def _extract_int(text: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _extract_year_range(text: Column, pattern: str) -> Column:
    return _year_range_struct(
        _extract_int(text, pattern, 1), _extract_int(text, pattern, 2)
    )


def _year_range_struct(min_years: Column | int, max_years: Column | int) -> Column:
    return F.struct(F.lit(min_years).alias("min"), F.lit(max_years).alias("max"))
