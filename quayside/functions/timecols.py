"""Time helpers that do not depend on the session time zone.

All event and broker times are instants; dates and hour buckets are taken in
UTC from epoch microseconds, so a job gives the same answer whatever
``spark.sql.session.timeZone`` the caller's session carries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long") * F.lit(MICROS_PER_HOUR)
    )


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double, to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def seconds_between(start: Column, end: Column) -> Column:
    """(end - start) in seconds as a double, to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def plus_hours(ts: Column, hours: Column) -> Column:
    """ts + hours (whole hours); NULL if either is NULL."""
    return F.timestamp_micros(F.unix_micros(ts) + hours.cast("long") * F.lit(MICROS_PER_HOUR))


def parse_utc_iso(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6 digit fraction as UTC.

    Any other text, and impossible dates such as February 30th, give NULL.
    The explicit ``Z`` makes the parse independent of the session time zone.
    """
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    return F.when(shaped, F.concat(text, F.lit("Z")).try_cast("timestamp"))
