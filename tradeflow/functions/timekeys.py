"""Time keys and range bounds.

Trade times travel as text (``YYYY-MM-DDTHH:MM:SS.mmmZ``).  The rollup and the
report compare that text directly, as the stored keys do; only the event-time
stream reads it as a real instant.  Bounds computed from a fixed ``as_of`` are
Python literals, so Catalyst folds them and pushes the comparison into the
Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_KEY_LENGTH = 13  # "YYYY-MM-DDTHH"

# Text shapes accepted as a date-time for event-time work: date, 'T' or a
# space, time with an optional fraction, then 'Z', a numeric offset or nothing
# (meaning UTC).
_EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"


def as_utc(as_of: datetime | str | None) -> datetime:
    """Normalise ``as_of`` (a datetime, ISO text, or None for now) to an aware UTC datetime."""
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        as_of = datetime.fromisoformat(text)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def iso_text(t: datetime) -> str:
    """ISO text of a UTC instant ending ``+00:00``; six fraction digits, left out when zero."""
    return t.astimezone(timezone.utc).isoformat()


def hour_text(t: datetime) -> str:
    """Hour key ``YYYY-MM-DDTHH`` of a UTC instant."""
    return t.astimezone(timezone.utc).strftime("%Y-%m-%dT%H")


def hour_key(ts: Column) -> Column:
    """The first 13 characters of a timestamp text, ``YYYY-MM-DDTHH``; no validation or zone change."""
    return F.substring(ts, 1, HOUR_KEY_LENGTH)


def trailing_bounds_text(as_of: datetime | str | None = None, hours: int = 1, floor_lower: bool = False) -> tuple[str, str]:
    """Text bounds ``[as_of - hours, as_of)`` for comparing trade timestamp text.

    With ``floor_lower`` the lower bound is floored to the whole hour, so that
    the range covers whole hours from its start.
    """
    hi = as_utc(as_of)
    lo = hi - timedelta(hours=hours)
    if floor_lower:
        lo = lo.replace(minute=0, second=0, microsecond=0)
    return iso_text(lo), iso_text(hi)


def report_bounds_text(as_of: datetime | str | None = None, hours: int = 6) -> tuple[str, str]:
    """Hour keys ``(lo, hi)`` of the last ``hours`` completed UTC hours before ``as_of``."""
    hi = as_utc(as_of).replace(minute=0, second=0, microsecond=0)
    lo = hi - timedelta(hours=hours)
    return hour_text(lo), hour_text(hi)


def hours_between(lo: datetime, hi: datetime) -> list[str]:
    """Hour keys of ``lo``'s hour and of each later whole hour up to ``hi``'s hour."""
    t = lo.replace(minute=0, second=0, microsecond=0)
    end = hi.replace(minute=0, second=0, microsecond=0)
    keys = []
    while t <= end:
        keys.append(hour_text(t))
        t += timedelta(hours=1)
    return keys


def _iso_col(t: Column) -> Column:
    frac = F.date_format(t, "SSSSSS")
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(base, F.when(frac == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac)), F.lit("+00:00"))


def trailing_bounds(as_of: Column, hours: int = 1) -> tuple[Column, Column]:
    """Column form of :func:`trailing_bounds_text` for a timestamp column ``as_of`` (session zone UTC)."""
    lo = as_of - F.make_dt_interval(F.lit(0), F.lit(hours))
    return _iso_col(lo), _iso_col(as_of)


def report_bounds(as_of: Column, hours: int = 6) -> tuple[Column, Column]:
    """Column form of :func:`report_bounds_text` for a timestamp column ``as_of`` (session zone UTC)."""
    hi = F.date_trunc("hour", as_of)
    lo = hi - F.make_dt_interval(F.lit(0), F.lit(hours))
    return F.date_format(lo, "yyyy-MM-dd'T'HH"), F.date_format(hi, "yyyy-MM-dd'T'HH")


def event_time(ts: Column) -> Column:
    """Trade timestamp text read as an instant.

    Surrounding spaces are ignored; 'T' or a space may separate date and time;
    'Z' or a numeric offset is applied and no zone means UTC.  Null, empty or
    any other text gives null.
    """
    t = F.trim(ts)
    zoned = F.when(t.rlike(_ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(_EVENT_TIME_PATTERN), F.try_to_timestamp(zoned.cast("string")))
