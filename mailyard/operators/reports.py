"""Chart-ready reports: ordered two-column series with an explicit ``position``.

Rankings return ``(position, name, value)`` and histograms ``(position, label, value)``.
Rankings are top-k queries (``orderBy(...).limit(k)`` plans as a bounded per-task
top-k, never a global sort); positions are numbered only after the result is cut
down to k rows, or on histograms whose size is bounded by their calendar (24 hours,
7 weekdays, 12 months, a year range) or by the size range.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions.calendar import MONTH_LABELS, WEEKDAY_NAMES, calendar_parts
from mailyard.functions.subjects import thread_of
from mailyard.operators import statistics as stats
from mailyard.session import materialize


def _numbered(rows: DataFrame, order: list[Column], *columns: str) -> DataFrame:
    """Number rows 1, 2, ... in ``order``; only for results already known to be small."""
    position = F.row_number().over(Window.orderBy(*order)).cast("int").alias("position")
    return rows.select(position, *columns)


def rank_counts(counts: DataFrame, name: str, k: int) -> DataFrame:
    """Top k of a (name, n) count table as (position, name, value); ties by name ascending."""
    order = [F.col("value").desc(), F.col("name").asc()]
    top = (counts.select(F.col(name).alias("name"), F.col("n").cast("long").alias("value"))
           .orderBy(*order).limit(k))
    return _numbered(top, order, "name", "value")


def top_senders(messages: DataFrame, k: int = 50) -> DataFrame:
    """The k busiest senders, largest first; ties by sender text ascending."""
    return rank_counts(stats.count_sent(messages), "sender", k)


def top_recipients(messages: DataFrame, k: int = 50) -> DataFrame:
    """The k addresses with the most To entries."""
    return rank_counts(stats.count_received(messages), "recipient", k)


def top_threads(messages: DataFrame, k: int = 50) -> DataFrame:
    """The k longest threads by message count, without per-sender rows."""
    return rank_counts(stats.count_by_thread(messages), "thread", k)


def _histogram(counts: DataFrame, order_col: str, label: Column) -> DataFrame:
    rows = counts.select(F.col(order_col), label.alias("label"), F.col("n").cast("long").alias("value"))
    return _numbered(rows, [F.col(order_col).asc()], "label", "value")


def size_report(messages: DataFrame, min_kb: int = 20, width_kb: int = 20) -> DataFrame:
    """Size histogram from ``min_kb`` up, in numeric order; gaps stay unfilled."""
    counts = stats.count_by_size(messages, width_kb).where(F.col("size_kb") >= min_kb)
    return _histogram(counts, "size_kb", F.col("size_kb").cast("string"))


def weekday_report(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Dated messages per weekday, Sunday first, with English day names."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return _histogram(stats.count_by_weekday(messages, tz), "day_of_week",
                      F.element_at(names, F.col("day_of_week")))


def hour_report(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Dated messages per hour of day, 0 to 23, labelled with the unpadded hour."""
    return _histogram(stats.count_by_hour(messages, tz), "hour", F.col("hour").cast("string"))


def sent_within_years(first: int, last: int) -> Column:
    """A ``sent_at`` range holding every instant whose year, in any time zone, lies in
    [first, last]: the UTC years widened by a day each way.

    The bounds are constants, so the filter reaches the Parquet reader and row groups
    outside the range are skipped; the exact year test still follows the calendar.
    """
    day = 86400
    start = dt.datetime(first, 1, 1, tzinfo=dt.timezone.utc).timestamp() - day
    end = dt.datetime(last + 1, 1, 1, tzinfo=dt.timezone.utc).timestamp() + day
    return ((F.col("sent_at") >= F.timestamp_seconds(F.lit(int(start))))
            & (F.col("sent_at") < F.timestamp_seconds(F.lit(int(end)))))


def month_report(messages: DataFrame, year: int = 2001, tz: str = "UTC") -> DataFrame:
    """One year's messages per month, labelled Jan to Dec."""
    names = F.array(*[F.lit(n) for n in MONTH_LABELS])
    counts = (stats.count_by_month(messages.where(sent_within_years(year, year)), tz)
              .where(F.col("year") == year))
    return _histogram(counts, "month", F.element_at(names, F.col("month")))


def year_report(messages: DataFrame, first: int = 1997, last: int = 2002, tz: str = "UTC") -> DataFrame:
    """Messages per year within [first, last]; implausible years fall outside and are left out."""
    counts = (stats.count_by_year(messages.where(sent_within_years(first, last)), tz)
              .where(F.col("year").between(first, last)))
    return _histogram(counts, "year", F.col("year").cast("string"))


def largest_messages(messages: DataFrame, k: int = 50) -> DataFrame:
    """The k largest messages, ties by Message-ID (NULL last) then row id."""
    order = [F.col("size_bytes").desc(), F.col("message_id").asc_nulls_last(), F.col("id").asc()]
    top = messages.select("size_bytes", "message_id", "sender", "id").orderBy(*order).limit(k)
    return _numbered(top, order, "size_bytes", "message_id", "sender", "id")


def busiest_days(messages: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """The k calendar days with the most dated messages, ties by earlier date."""
    order = [F.col("n").desc(), F.col("date").asc()]
    top = stats.count_by_date(messages, tz).orderBy(*order).limit(k)
    return _numbered(top, order, "date", "n")


# Chart name -> (report, name of its first CSV column), as the web view shows them.
CHARTS = {
    "msg-sent": (top_senders, "name"),
    "msg-received": (top_recipients, "name"),
    "msg-thread-length": (top_threads, "name"),
    "msg-by-size": (size_report, "label"),
    "msg-by-day-week": (weekday_report, "label"),
    "msg-by-hour-day": (hour_report, "label"),
    "msg-by-month-2001": (month_report, "label"),
    "msg-by-year": (year_report, "label"),
}


def with_short_name(ranking: DataFrame) -> DataFrame:
    """Add ``short_name`` for axis labels: names over 32 characters keep '...' and their last 29."""
    name = F.col("name")
    return ranking.withColumn("short_name", F.when(
        F.length(name) > 32, F.concat(F.lit("..."), F.right(name, F.lit(29)))).otherwise(name))


def with_scaled(histogram: DataFrame, unit: int = 1000) -> DataFrame:
    """Add ``scaled``, the value in units of ``unit`` messages; size charts use 10."""
    return histogram.withColumn("scaled", F.col("value") / F.lit(unit))


def chart_counts(messages: DataFrame, tz: str = "UTC", width_kb: int = 20) -> DataFrame:
    """Every count the charts need, from one scan and one aggregation: (grain, key, num, n).

    Each message emits one (grain, key) pair per chart it counts toward, each under that
    chart's own rule (senders and sizes need a sender, threads a non-empty thread, the
    calendar charts a date) plus one pair per To entry. ``num`` carries the numeric value
    of calendar and size keys for ordering.
    """
    cal = calendar_parts(F.col("sent_at"), tz)
    thread = thread_of(F.col("subject"))
    has_sender = F.col("sender").isNotNull()
    dated = F.col("sent_at").isNotNull()

    def pair(grain: str, key: Column, num: Column, condition: Column) -> Column:
        return F.when(condition, F.struct(F.lit(grain).alias("grain"), key.cast("string").alias("key"),
                                          num.cast("long").alias("num")))

    size_kb = (F.floor(F.col("size_bytes") / F.lit(width_kb * 1024)) * F.lit(width_kb))
    none = F.lit(None)
    pairs = F.array(
        pair("sender", F.col("sender"), none, has_sender),
        pair("thread", thread, none, thread != ""),
        pair("size", size_kb, size_kb, has_sender),
        pair("weekday", cal["day_of_week"], cal["day_of_week"], dated),
        pair("hour", cal["hour"], cal["hour"], dated),
        pair("month", cal["month"], cal["year"] * 100 + cal["month"], dated),
        pair("year", cal["year"], cal["year"], dated))
    recipients = F.transform(
        F.coalesce(F.col("recipients"), F.array().cast("array<string>")),
        lambda r: F.struct(F.lit("recipient").alias("grain"), r.alias("key"),
                           F.lit(None).cast("long").alias("num")))
    every = F.filter(F.concat(pairs, recipients), lambda p: p.isNotNull())
    return (messages.select(F.explode(every).alias("_p")).select("_p.*")
            .groupBy("grain", "key", "num").agg(F.count(F.lit(1)).alias("n")))


def chart_exports(messages: DataFrame, year: int = 2001, first: int = 1997, last: int = 2002,
                  k: int = 50, min_kb: int = 20) -> DataFrame:
    """All chart series as one labelled table: (chart, position, label, value).

    The counts come from :func:`chart_counts` (one scan of the messages), checkpointed
    once; the eight series are then cut from that small table.
    """
    counts = materialize(chart_counts(messages))

    def grain(name: str) -> DataFrame:
        return counts.where(F.col("grain") == name)

    def top(name: str) -> DataFrame:
        return rank_counts(grain(name), "key", k).select("position", F.col("name").alias("label"), "value")

    def histogram(name: str, label: Column, condition: Column = F.lit(True)) -> DataFrame:
        return _histogram(grain(name).where(condition), "num", label)

    weekdays = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    months = F.array(*[F.lit(n) for n in MONTH_LABELS])
    series = {
        "msg-sent": top("sender"),
        "msg-received": top("recipient"),
        "msg-thread-length": top("thread"),
        "msg-by-size": histogram("size", F.col("key"), F.col("num") >= min_kb),
        "msg-by-day-week": histogram("weekday", F.element_at(weekdays, F.col("num").cast("int"))),
        "msg-by-hour-day": histogram("hour", F.col("key")),
        "msg-by-month-2001": histogram(
            "month", F.element_at(months, (F.col("num") % 100).cast("int")),
            F.col("num").between(year * 100 + 1, year * 100 + 12)),
        "msg-by-year": histogram("year", F.col("key"), F.col("num").between(first, last)),
    }
    parts = [df.select(F.lit(chart).alias("chart"), "position", "label", "value")
             for chart, df in series.items()]
    return reduce(DataFrame.unionByName, parts)


def chart_display(charts: DataFrame) -> DataFrame:
    """Rows of :func:`chart_exports` with ``shown_label`` and ``shown_value``, as readers see the charts.

    Rankings show short names and plain values; size charts count in tens of messages and
    calendar charts in thousands.
    """
    ranking = F.col("chart").isin("msg-sent", "msg-received", "msg-thread-length")
    short = with_short_name(charts.withColumn("name", F.col("label"))).drop("name")
    unit = F.when(ranking, 1).when(F.col("chart") == "msg-by-size", 10).otherwise(1000)
    return short.select("chart", "position", "label", "value",
                        F.when(ranking, F.col("short_name")).otherwise(F.col("label")).alias("shown_label"),
                        (F.col("value") / unit).alias("shown_value"))
