"""Arithmetic helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an unrounded percentage (0-100) of `total`, or null if `total` is zero."""
    return F.try_divide(part, total) * 100


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
