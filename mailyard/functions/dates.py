"""RFC 5322 ``Date`` headers as instants, as Spark column expressions.

Accepted: an optional weekday, ``d MMM yyyy H:mm[:ss]`` and a zone that is either a
numeric offset or one of the named zones below, optionally followed by a comment such
as ``(PDT)``. Two-digit years 00 to 49 are 20xx, 50 to 99 are 19xx. Impossible dates
(31 Feb, hour 25) and anything else give NULL; the session time zone never matters.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyard.functions.calendar import MONTH_LABELS

DATE_PATTERN = (
    r"^\s*(?:[A-Za-z]+\s*,?\s*)?"        # optional weekday
    r"(\d{1,2})\s+([A-Za-z]{3})\s+(\d{2,4})\s+"  # day, month name, year
    r"(\d{1,2}):(\d{2})(?::(\d{2}))?"    # hour, minute, optional second
    r"\s*([+-]\d{4}|[A-Za-z]{1,5})?"     # zone
    r"\s*(?:\(.*\))?\s*$"                # optional trailing comment
)

# Named zones of RFC 5322 with their fixed offsets in minutes (daylight names included).
NAMED_ZONES = {
    "UT": 0, "GMT": 0, "Z": 0,
    "EST": -300, "EDT": -240,
    "CST": -360, "CDT": -300,
    "MST": -420, "MDT": -360,
    "PST": -480, "PDT": -420,
}


def _month_number() -> Column:
    return F.create_map(*chain.from_iterable(
        (F.lit(name.lower()), F.lit(i + 1)) for i, name in enumerate(MONTH_LABELS)))


def _zone_offset() -> Column:
    return F.create_map(*chain.from_iterable(
        (F.lit(name), F.lit(offset)) for name, offset in NAMED_ZONES.items()))


# Marks a value the date pattern matched, ahead of its groups joined by '|'.
_MATCHED = "\u0001"


def date_fields(value: Column) -> Column:
    """The date pattern's groups as an array of 7 strings, or NULL when it does not match.

    One regular-expression pass extracts every group, instead of one pass per group.
    """
    groups = _MATCHED + "|".join(f"${i}" for i in range(1, 8))
    replaced = F.regexp_replace(value, DATE_PATTERN, groups)
    return F.when(F.startswith(replaced, F.lit(_MATCHED)),
                  F.split(F.substr(replaced, F.lit(2)), r"\|", -1))


def instant_from_fields(fields: Column) -> Column:
    """The instant named by :func:`date_fields`, or NULL for impossible dates and unknown zones."""
    def group(i: int) -> Column:
        return F.get(fields, i - 1)
    day = group(1).try_cast("int")
    month = F.try_element_at(_month_number(), F.lower(group(2)))
    year_text = group(3)
    year_digits = year_text.try_cast("int")
    year = (F.when(F.length(year_text) == 2,
                   F.when(year_digits < 50, year_digits + 2000).otherwise(year_digits + 1900))
            .when(F.length(year_text) == 3, year_digits + 1900)
            .otherwise(year_digits))
    hour = group(4).try_cast("int")
    minute = group(5).try_cast("int")
    second = F.coalesce(F.nullif(group(6), F.lit("")).try_cast("int"), F.lit(0))
    zone = group(7)
    numeric = zone.rlike(r"^[+-]\d{4}$")
    hours, minutes = F.substring(zone, 2, 2).try_cast("int"), F.substring(zone, 4, 2).try_cast("int")
    numeric_offset = F.when(numeric & (minutes < 60),
                            F.when(F.startswith(zone, F.lit("-")), -1).otherwise(1) * (hours * 60 + minutes))
    offset = F.when(numeric, numeric_offset).otherwise(F.try_element_at(_zone_offset(), F.upper(zone)))
    # Subtracting minutes takes every written offset; zone names stop at 18 hours.
    instant = F.timestamp_add("MINUTE", -offset, F.try_make_timestamp(
        year, month, day, hour, minute, second.cast("decimal(16,6)"), F.lit("UTC")))
    return F.when(fields.isNotNull() & offset.isNotNull() & (second < 60), instant)
