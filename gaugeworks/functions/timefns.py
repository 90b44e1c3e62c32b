"""Time bucketing and time-text parsing that do not depend on the session zone.

Local calendar buckets are computed from epoch microseconds plus a fixed
offset, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.schema import LOCAL_OFFSET_MINUTES, LOCAL_OFFSET_TEXT

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Accepted reading-time text: date, 'T' or blank, time with optional
# fraction, then optionally 'Z' or a +-HH:MM offset.
TIME_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _floor_div(x: Column, d: int) -> Column:
    return F.floor(x / F.lit(d)).cast("long")


def local_micros(ts: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Epoch microseconds of the local wall-clock time at a fixed offset."""
    return F.unix_micros(_c(ts)) + F.lit(offset_minutes * MICROS_PER_MINUTE)


def local_date(ts: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Calendar date of an instant in local time."""
    days = _floor_div(local_micros(ts, offset_minutes), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_date_start(day: Column, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """The instant at which a local calendar date begins."""
    micros = F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY) - F.lit(
        offset_minutes * MICROS_PER_MINUTE
    )
    return F.timestamp_micros(micros)


def local_day_start(ts: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Start of the local day holding an instant, as a timestamp."""
    return local_date_start(local_date(ts, offset_minutes), offset_minutes)


def local_month(ts: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """First day of the local calendar month holding an instant, as a date."""
    return F.trunc(local_date(ts, offset_minutes), "month")


def local_month_start(ts: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Start of the local month holding an instant, as a timestamp."""
    return local_date_start(local_month(ts, offset_minutes), offset_minutes)


def local_hour_start(ts: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Start of the local hour holding an instant, as a timestamp."""
    hours = _floor_div(local_micros(ts, offset_minutes), MICROS_PER_HOUR)
    return F.timestamp_micros(
        hours * F.lit(MICROS_PER_HOUR) - F.lit(offset_minutes * MICROS_PER_MINUTE)
    )


GRAINS = ("h", "d", "m")


def bucket_start(ts: Column | str, grain: str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Start of the hour (``h``), local day (``d``) or local month (``m``)."""
    if grain == "h":
        return local_hour_start(ts, offset_minutes)
    if grain == "d":
        return local_day_start(ts, offset_minutes)
    if grain == "m":
        return local_month_start(ts, offset_minutes)
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in minutes, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_MINUTE))


def is_time_text(text: Column | str) -> Column:
    """True when the text has the accepted reading-time shape."""
    return _c(text).rlike(TIME_TEXT_PATTERN)


def parse_time_text(text: Column | str, default_offset: str = LOCAL_OFFSET_TEXT) -> Column:
    """Parse reading-time text to an instant; text without offset is local time.

    Anything that is not date, time, optional fraction and optional zone
    (bare dates, ``DD/MM/YYYY``, ``''``, words, month 13) gives NULL.  Each
    row is parsed on its own, so one format never nulls another.
    """
    t = _c(text)
    date_part = F.regexp_extract(t, TIME_TEXT_PATTERN, 1)
    time_part = F.regexp_extract(t, TIME_TEXT_PATTERN, 2)
    zone = F.regexp_extract(t, TIME_TEXT_PATTERN, 4)
    iso = F.concat(
        date_part,
        F.lit("T"),
        time_part,
        F.when(zone == "", F.lit(default_offset)).otherwise(zone),
    )
    return F.when(is_time_text(t), iso.try_cast("timestamp"))
