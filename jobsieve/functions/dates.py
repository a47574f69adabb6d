"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def iso_date(value: Column) -> Column:
    """Parse a year-month-day date with optional zero padding. Return null for invalid input."""
    text = value.cast("string")
    well_formed = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(well_formed, text.try_cast("date"))


def epoch_period_index(moment: Column | str, hours: int) -> Column:
    """Return the number of whole `hours`-long periods between the Unix epoch and `moment`."""
    micros = F.unix_micros(moment)
    period_micros = F.lit(hours * MICROS_PER_HOUR)
    return ((micros - F.pmod(micros, period_micros)) / period_micros).cast("long")


def utc_date(moment: Column | str) -> Column:
    return F.date_from_unix_date(epoch_period_index(moment, 24).cast("int"))


def truncate_to_utc_hour(moment: Column | str) -> Column:
    return F.timestamp_micros(epoch_period_index(moment, 1) * MICROS_PER_HOUR)
