"""Time functions: ISO-8601 parsing to UTC and fetch-time stamping.

All arithmetic is on TIMESTAMP_NTZ values holding UTC, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or blank, hh:mm[:ss[.fraction]], then an
# optional 'Z' or +hh:mm / -hh:mm / +hhmm / +hh offset.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def parse_utc(text: Column) -> Column:
    """ISO-8601 text to a UTC TIMESTAMP_NTZ; an offset is applied, Z or none means UTC.

    Any other text, such as ``15/01/2024 20:00`` or ``unknown``, gives null.
    """
    trimmed = text
    date_part = F.regexp_extract(trimmed, ISO_DATETIME, 1)
    time_part = F.regexp_extract(trimmed, ISO_DATETIME, 2)
    zone = F.regexp_extract(trimmed, ISO_DATETIME, 3)
    local = F.concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz")
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(F.length(digits) == 5, F.substring(digits, 4, 2).cast("int")).otherwise(F.lit(0))
    offset_minutes = F.when(
        F.length(digits) >= 3, sign * (F.substring(digits, 2, 2).cast("int") * 60 + minutes)
    ).otherwise(F.lit(0))
    utc = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(trimmed.rlike(ISO_DATETIME), utc).cast("timestamp_ntz")


def stamp(ts: Column, grain: str) -> Column:
    """Cut a UTC fetch time to the storage grain: a DATE for ``day``, the hour for ``hour``."""
    if grain == "day":
        return F.to_date(ts)
    if grain == "hour":
        return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))
    raise ValueError(f"unknown grain {grain!r}; use 'day' or 'hour'")


def micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later`` (TIMESTAMP_NTZ), with no time zone involved.

    The difference is taken as a day-time interval, which is plain wall-clock
    arithmetic, and then read field by field.
    """
    gap = later - earlier
    part = lambda unit: F.extract(F.lit(unit), gap)
    return (
        part("DAY").cast("bigint") * 86_400_000_000
        + part("HOUR").cast("bigint") * 3_600_000_000
        + part("MINUTE").cast("bigint") * 60_000_000
        + (part("SECOND") * 1_000_000).cast("bigint")
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, with no time zone involved."""
    return micros_between(ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
