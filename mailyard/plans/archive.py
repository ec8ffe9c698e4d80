"""Statistics and reports over the parsed messages of an archive folder.

Each function takes ``(spark, base_dir)``, reads ``parsed_messages`` from the folder
and returns the result DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailyard.operators import correspondents, reports, sharing, statistics, transforms
from mailyard.session import materialize, scratch_path
from mailyard.sinks import write_chart_table, write_report
from mailyard.sources import tables


def messages(spark: SparkSession, base: str) -> DataFrame:
    return tables.load(spark, base, "parsed_messages")


def _written(report: DataFrame, name: str, first_column: str) -> DataFrame:
    """Store a report, write it as ``<name>.csv`` in a fresh folder below the checkpoint
    folder (header ``<first_column>,value``, position order) and return its rows."""
    rows = materialize(report)
    write_report(rows, f"{scratch_path(rows.sparkSession, 'reports')}/{name}.csv", first_column)
    return rows


def explode_recipients(spark: SparkSession, base: str) -> DataFrame:
    return transforms.explode_recipients(messages(spark, base))


def with_calendar(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    cal = transforms.with_calendar(messages(spark, base).select("id", "sent_at"), tz)
    return cal.select("id", "sent_at", "year", "month", "day", "date", "day_of_week", "hour")


def with_thread(spark: SparkSession, base: str) -> DataFrame:
    return transforms.with_thread(messages(spark, base).select("id", "subject"))


def with_size_bucket(spark: SparkSession, base: str, width_kb: int = 20) -> DataFrame:
    return transforms.with_size_bucket(messages(spark, base).select("id", "size_bytes"), width_kb)


def count_by_size(spark: SparkSession, base: str) -> DataFrame:
    return statistics.count_by_size(messages(spark, base))


def count_by_thread(spark: SparkSession, base: str) -> DataFrame:
    return statistics.count_by_thread(messages(spark, base))


def count_by_thread_sender(spark: SparkSession, base: str) -> DataFrame:
    return statistics.count_by_thread_sender(messages(spark, base))


def thread_activity(spark: SparkSession, base: str) -> DataFrame:
    return statistics.thread_activity(messages(spark, base))


def count_by_year(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.count_by_year(messages(spark, base), tz)


def count_by_month(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.count_by_month(messages(spark, base), tz)


def count_by_date(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.count_by_date(messages(spark, base), tz)


def count_by_weekday(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.count_by_weekday(messages(spark, base), tz)


def count_by_hour(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.count_by_hour(messages(spark, base), tz)


def count_by_hour_local(spark: SparkSession, base: str,
                        tz: str = "America/Los_Angeles") -> DataFrame:
    """Messages per hour of day on a wall clock with daylight saving (Los Angeles by default)."""
    return statistics.count_by_hour(messages(spark, base), tz)


def count_by_period(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.count_by_period(messages(spark, base), tz)


def weekday_hour_grid(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.weekday_hour_grid(messages(spark, base), tz)


def count_sent(spark: SparkSession, base: str) -> DataFrame:
    return statistics.count_sent(messages(spark, base))


def count_received(spark: SparkSession, base: str) -> DataFrame:
    return statistics.count_received(messages(spark, base))


def count_sent_by_period(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.count_sent_by_period(messages(spark, base), tz)


def count_received_by_period(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.count_received_by_period(messages(spark, base), tz)


def count_by_mailbox(spark: SparkSession, base: str) -> DataFrame:
    return statistics.count_by_mailbox(messages(spark, base))


def folder_sender_mix(spark: SparkSession, base: str) -> DataFrame:
    return statistics.folder_sender_mix(messages(spark, base))


def count_pairs(spark: SparkSession, base: str) -> DataFrame:
    return statistics.count_pairs(messages(spark, base))


def address_activity(spark: SparkSession, base: str) -> DataFrame:
    return statistics.address_activity(messages(spark, base))


def thread_by_month(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return statistics.thread_by_month(messages(spark, base), tz)


def count_by_recipient_count(spark: SparkSession, base: str) -> DataFrame:
    return statistics.count_by_recipient_count(messages(spark, base))


def thread_summary(spark: SparkSession, base: str) -> DataFrame:
    return statistics.thread_summary(messages(spark, base))


def sender_span(spark: SparkSession, base: str) -> DataFrame:
    return statistics.sender_span(messages(spark, base))


def duplicate_copies(spark: SparkSession, base: str) -> DataFrame:
    return statistics.duplicate_copies(messages(spark, base))


def top_senders(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    return _written(reports.top_senders(messages(spark, base), k), "top_senders", "name")


def top_recipients(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    return _written(reports.top_recipients(messages(spark, base), k), "top_recipients", "name")


def top_threads(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    return _written(reports.top_threads(messages(spark, base), k), "top_threads", "name")


def size_report(spark: SparkSession, base: str, min_kb: int = 20) -> DataFrame:
    return _written(reports.size_report(messages(spark, base), min_kb), "size_report", "label")


def weekday_report(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return _written(reports.weekday_report(messages(spark, base), tz), "weekday_report", "label")


def hour_report(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return _written(reports.hour_report(messages(spark, base), tz), "hour_report", "label")


def month_report(spark: SparkSession, base: str, year: int = 2001, tz: str = "UTC") -> DataFrame:
    return _written(reports.month_report(messages(spark, base), year, tz), "month_report", "label")


def year_report(spark: SparkSession, base: str, first: int = 1997, last: int = 2002,
                tz: str = "UTC") -> DataFrame:
    return _written(reports.year_report(messages(spark, base), first, last, tz), "year_report", "label")


def largest_messages(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    return reports.largest_messages(messages(spark, base), k)


def busiest_days(spark: SparkSession, base: str, k: int = 10, tz: str = "UTC") -> DataFrame:
    return reports.busiest_days(messages(spark, base), k, tz)


def chart_exports(spark: SparkSession, base: str) -> DataFrame:
    """Every chart series as labelled rows, also written as one CSV per chart."""
    rows = materialize(reports.chart_exports(messages(spark, base)))
    write_chart_table(rows, scratch_path(spark, "charts"))
    return rows


def chart_display(spark: SparkSession, base: str) -> DataFrame:
    """The charts with shortened names and scaled values."""
    return reports.chart_display(reports.chart_exports(messages(spark, base)))


def shareable_archive(spark: SparkSession, base: str) -> DataFrame:
    """The archive's messages under pseudonyms, with a secret that nobody keeps."""
    return sharing.shareable_archive(messages(spark, base))


def address_book(spark: SparkSession, base: str) -> DataFrame:
    return correspondents.address_book(messages(spark, base))


def unusual_weeks(spark: SparkSession, base: str) -> DataFrame:
    return correspondents.unusual_weeks(messages(spark, base))
