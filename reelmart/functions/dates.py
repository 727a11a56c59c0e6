"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_SECONDS_PER_DAY = 86_400


def to_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats or invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def days_late(instant: Column, due_date: Column) -> Column:
    """Return the number of UTC days a timestamp is past ``due_date``, or 0 if it is not late."""
    return F.greatest(F.datediff(utc_date(instant), due_date), F.lit(0))


def decade_of(date_col: Column) -> Column:
    """Return the year of a date, rounded down to a multiple of ten."""
    year = F.year(date_col)
    return year - F.pmod(year, F.lit(10))
