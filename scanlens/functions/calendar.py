"""UTC calendar parts of a timestamp, independent of the session time zone.

Spark's ``hour``, ``to_date`` and ``date_trunc`` follow
``spark.sql.session.timeZone``.  The scan log is defined in UTC, so these
helpers work on microseconds since the epoch instead; the result is the same in
every session and the arithmetic stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC."""
    return F.unix_micros(_col(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the day, 0-23, in UTC."""
    return F.pmod(F.floor(micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 in UTC."""
    return F.floor(micros(ts) / MICROS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_weekday(ts: Column | str) -> Column:
    """Day of the week in UTC, Monday = 0 to Sunday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_day_number(ts) + 3, F.lit(7)).cast("int")


def utc_minute_bucket(ts: Column | str, minutes: int) -> Column:
    """Start of the UTC bucket of ``minutes`` minutes holding ``ts``."""
    size = minutes * MICROS_PER_MINUTE
    return F.timestamp_micros(F.floor(micros(ts) / size) * size)


def utc_hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to its UTC clock hour."""
    return utc_minute_bucket(ts, 60)


def utc_minute_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` of ``ts`` in UTC."""
    m = micros(ts)
    return F.format_string(
        "%s %02d:%02d",
        utc_date(ts).cast("string"),
        utc_hour(ts),
        F.pmod(F.floor(m / MICROS_PER_MINUTE), F.lit(60)),
    )
