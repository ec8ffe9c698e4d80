"""Calendar parts of an instant in a chosen time zone, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first (day_of_week 1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# English month abbreviations, January first.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def wall_clock(instant: Column, tz: str = "UTC") -> Column:
    """The local date-time (TIMESTAMP_NTZ) an instant shows on a clock in ``tz``.

    The instant is first written as UTC wall-clock time from its epoch microseconds, so
    the session time zone plays no part, then converted with the zone's rules
    (daylight saving included).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = epoch + F.unix_micros(instant) * F.expr("INTERVAL 1 MICROSECOND")
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def calendar_parts(instant: Column, tz: str = "UTC") -> dict[str, Column]:
    """year, month, day, date, day_of_week (1 = Sunday) and hour of an instant in ``tz``."""
    local = wall_clock(instant, tz)
    return {
        "year": F.year(local),
        "month": F.month(local),
        "day": F.dayofmonth(local),
        "date": F.to_date(local),
        "day_of_week": F.dayofweek(local),
        "hour": F.hour(local),
    }
