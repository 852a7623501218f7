"""Time expressions that do not depend on the session time zone.

Creation times travel as ISO-8601 text and are parsed only to measure
latency.  Parsing, bucketing and formatting here are written so that the
result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdictkit.functions.text import strip_blanks

# ISO-8601 date-time accepted as a creation time: date, 'T' or a space,
# hh:mm:ss, an optional fraction of up to six digits and an optional zone.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value: str | _dt.datetime | Column) -> Column:
    """A timestamp literal; naive datetimes and zone-less text mean UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        value = value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return parse_iso_instant(F.lit(value))


def parse_iso_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text into a timestamp; null when it is not a date-time.

    Surrounding blanks are trimmed.  Text without a zone is read as UTC.
    Impossible dates, other layouts, epoch numbers, words and empty text give
    null instead of failing the job.
    """
    s = strip_blanks(_col(c))
    zoned = F.when(s.rlike(_ZONE_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def latency_ms_whole_seconds(processed: Column | str, created: Column | str) -> Column:
    """Latency as whole seconds of each side, subtracted, times 1000.

    Each instant is truncated to its second first, so 0.9 s -> 1.1 s gives
    1000 and 0.1 s -> 0.9 s gives 0.  Negatives are kept.
    """
    return (F.unix_seconds(_col(processed)) - F.unix_seconds(_col(created))) * F.lit(1000)


def latency_ms_millis(processed: Column | str, created: Column | str) -> Column:
    """Latency in whole milliseconds; sub-millisecond digits are dropped."""
    return F.unix_millis(_col(processed)) - F.unix_millis(_col(created))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_MICROS_PER_HOUR)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def format_utc_micros(ts: Column | str) -> Column:
    """ISO-8601 UTC text with six decimals and ``+00:00``.

    Built from epoch microseconds, so it does not depend on the session zone.
    """
    us = F.unix_micros(_col(ts))
    day = F.floor(us / F.lit(_MICROS_PER_DAY))
    rem = us - day * F.lit(_MICROS_PER_DAY)
    hh = F.floor(rem / F.lit(_MICROS_PER_HOUR))
    mm = F.floor(F.pmod(rem, F.lit(_MICROS_PER_HOUR)) / F.lit(60_000_000))
    ss = F.floor(F.pmod(rem, F.lit(60_000_000)) / F.lit(1_000_000))
    frac = F.pmod(rem, F.lit(1_000_000))

    def pad(x: Column, n: int) -> Column:
        return F.lpad(x.cast("string"), n, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
        pad(hh, 2), F.lit(":"), pad(mm, 2), F.lit(":"), pad(ss, 2), F.lit("."), pad(frac, 6),
        F.lit("+00:00"),
    )
