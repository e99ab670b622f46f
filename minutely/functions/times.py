"""Time buckets and instant parsing that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND

# ISO-8601 date-time with optional fraction (up to nanoseconds) and a required
# zone designator: ``Z`` or a signed ``hh:mm`` offset.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` from the Unix epoch (UTC)."""
    step = seconds * _MICROS_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return floor_time(ts, 3600)


def utc_minute(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC minute."""
    return floor_time(ts, 60)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(_MICROS_PER_DAY)).cast("int"))


def parse_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text with a zone designator into an instant; null if it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_INSTANT_PATTERN))


def zone_offset_minutes(text: Column | str) -> Column:
    """Minutes east of UTC written in ISO-8601 text: 0 for ``Z``; null if it does not parse."""
    t = _col(text)
    sign = F.regexp_extract(t, r"([+-])(\d{2}):(\d{2})$", 1)
    hours = F.regexp_extract(t, r"([+-])(\d{2}):(\d{2})$", 2).cast("int")
    minutes = F.regexp_extract(t, r"([+-])(\d{2}):(\d{2})$", 3).cast("int")
    offset = (hours * 60 + minutes) * F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
    return (
        F.when(parse_instant(t).isNull(), F.lit(None).cast("int"))
        .when(t.endswith("Z"), F.lit(0))
        .otherwise(offset.cast("int"))
    )


def duration_seconds(duration: str) -> int:
    """Length of a simple duration such as ``"1 minute"`` or ``"1 day"`` in seconds."""
    units = {
        "second": 1,
        "minute": 60,
        "hour": 3600,
        "day": 86400,
        "week": 7 * 86400,
    }
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in units:
        raise ValueError(f"unsupported duration unit in {duration!r}")
    return int(amount) * units[unit]
