"""Salary parsing and formatting. Salaries are stored in lakhs (100,000 rupees) per year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.rules import MAX_PLAUSIBLE_LAKHS, UNDISCLOSED_SALARY

RUPEES_PER_LAKH = 100_000

# Doubles at or above this magnitude have no fractional part.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def lakhs(rupees: Column) -> Column:
    """Convert rupees to lakhs, rounding half up to two decimals. NaN and infinity become null."""
    hundredths = rupees / (RUPEES_PER_LAKH // 100)
    return F.when(
        F.abs(hundredths) < _MIN_INTEGRAL_DOUBLE, F.floor(hundredths + 0.5) / 100
    ).when(F.abs(rupees) < float("inf"), rupees / RUPEES_PER_LAKH)


def format_salary_range(low: Column, high: Column) -> Column:
    """Format a range in lakhs, e.g. '4.5-6.0 LPA'. A null or zero minimum means undisclosed."""
    label = F.format_string("%s-%s LPA", _format_amount(low), _format_amount(high))
    return F.when(low != 0, label).otherwise(UNDISCLOSED_SALARY)


def salary_on_card(field: Column | str) -> Column:
    """Parse the first two numbers in a job card's salary into a struct of `min`, `max` and `ok`.

    A single number is used for both bounds. `ok` is false if a numeric token fails to parse, such
    as the lone dot in '5 Lacs P.A.'. Units are not converted.
    """
    tokens = F.regexp_extract_all(F.translate(field, ",", ""), F.lit("[0-9.]+"), 0)
    first, second = F.get(tokens, 0), F.get(tokens, 1)
    low = first.try_cast("double")
    high = F.coalesce(second, first).try_cast("double")
    return (
        F.when(
            F.lower(field).contains("not disclosed") | first.isNull(),
            _salary_range_struct(None, None, True),
        )
        .when(low.isNull() | high.isNull(), _salary_range_struct(None, None, False))
        .otherwise(_salary_range_struct(low, high, True))
    )


def is_plausible_salary(amount: Column) -> Column:
    return (amount > 0) & (amount <= MAX_PLAUSIBLE_LAKHS)


def _format_amount(amount: Column) -> Column:
    """Format an amount with one decimal place, or two if the second is nonzero."""
    formatted = F.regexp_replace(F.format_string("%.2f", amount), r"0\z", "")
    return F.when(amount.isNull(), "None").otherwise(formatted)


def _salary_range_struct(
    low: Column | None, high: Column | None, is_valid: bool
) -> Column:
    return F.struct(
        F.lit(low).cast("double").alias("min"),
        F.lit(high).cast("double").alias("max"),
        F.lit(is_valid).alias("ok"),
    )
