"""Every statistic over stored tables equals DuckDB SQL stating the same result."""

from __future__ import annotations

import pytest

from mailyard.plans import archive, archive_sql, imports, imports_sql, jobs, jobs_sql
from mailyard.plans import streams
from oracle import assert_same
from datafolders import data_path

CASES = {
    "count_by_year": (archive.count_by_year, archive_sql.COUNT_BY_YEAR),
    "count_by_month": (archive.count_by_month, archive_sql.COUNT_BY_MONTH),
    "count_by_date": (archive.count_by_date, archive_sql.COUNT_BY_DATE),
    "count_by_weekday": (archive.count_by_weekday, archive_sql.COUNT_BY_WEEKDAY),
    "count_by_hour": (archive.count_by_hour, archive_sql.COUNT_BY_HOUR),
    "count_by_hour_local": (archive.count_by_hour_local, archive_sql.COUNT_BY_HOUR_LOCAL),
    "weekday_hour_grid": (archive.weekday_hour_grid, archive_sql.WEEKDAY_HOUR_GRID),
    "count_by_period": (archive.count_by_period, archive_sql.COUNT_BY_PERIOD),
    "count_sent": (archive.count_sent, archive_sql.COUNT_SENT),
    "count_received": (archive.count_received, archive_sql.COUNT_RECEIVED),
    "count_sent_by_period": (archive.count_sent_by_period, archive_sql.COUNT_SENT_BY_PERIOD),
    "count_received_by_period": (archive.count_received_by_period,
                                 archive_sql.COUNT_RECEIVED_BY_PERIOD),
    "count_by_size": (archive.count_by_size, archive_sql.COUNT_BY_SIZE),
    "count_by_thread": (archive.count_by_thread, archive_sql.COUNT_BY_THREAD),
    "count_by_thread_sender": (archive.count_by_thread_sender, archive_sql.COUNT_BY_THREAD_SENDER),
    "thread_activity": (archive.thread_activity, archive_sql.THREAD_ACTIVITY),
    "count_by_mailbox": (archive.count_by_mailbox, archive_sql.COUNT_BY_MAILBOX),
    "count_pairs": (archive.count_pairs, archive_sql.COUNT_PAIRS),
    "folder_sender_mix": (archive.folder_sender_mix, archive_sql.FOLDER_SENDER_MIX),
    "address_activity": (archive.address_activity, archive_sql.ADDRESS_ACTIVITY),
    "thread_by_month": (archive.thread_by_month, archive_sql.THREAD_BY_MONTH),
    "count_by_recipient_count": (archive.count_by_recipient_count,
                                 archive_sql.COUNT_BY_RECIPIENT_COUNT),
    "thread_summary": (archive.thread_summary, archive_sql.THREAD_SUMMARY),
    "sender_span": (archive.sender_span, archive_sql.SENDER_SPAN),
    "duplicate_copies": (archive.duplicate_copies, archive_sql.DUPLICATE_COPIES),
    "explode_recipients": (archive.explode_recipients, archive_sql.EXPLODE_RECIPIENTS),
    "with_calendar": (archive.with_calendar, archive_sql.WITH_CALENDAR),
    "with_thread": (archive.with_thread, archive_sql.WITH_THREAD),
    "with_size_bucket": (archive.with_size_bucket, archive_sql.WITH_SIZE_BUCKET),
    "top_senders": (archive.top_senders, archive_sql.TOP_SENDERS),
    "top_recipients": (archive.top_recipients, archive_sql.TOP_RECIPIENTS),
    "top_threads": (archive.top_threads, archive_sql.TOP_THREADS),
    "size_report": (archive.size_report, archive_sql.SIZE_REPORT),
    "weekday_report": (archive.weekday_report, archive_sql.WEEKDAY_REPORT),
    "hour_report": (archive.hour_report, archive_sql.HOUR_REPORT),
    "month_report": (archive.month_report, archive_sql.MONTH_REPORT),
    "year_report": (archive.year_report, archive_sql.YEAR_REPORT),
    "largest_messages": (archive.largest_messages, archive_sql.LARGEST_MESSAGES),
    "busiest_days": (archive.busiest_days, archive_sql.BUSIEST_DAYS),
    "chart_exports": (archive.chart_exports, archive_sql.CHART_EXPORTS),
    "address_book": (archive.address_book, archive_sql.ADDRESS_BOOK),
    "unusual_weeks": (archive.unusual_weeks, archive_sql.UNUSUAL_WEEKS),
    "verify_import": (imports.verify_import, imports_sql.VERIFY_IMPORT),
    "label_mailboxes": (imports.label_mailboxes, imports_sql.LABEL_MAILBOXES),
    "drop_empty": (imports.drop_empty, imports_sql.DROP_EMPTY),
    "import_summary": (imports.import_summary, imports_sql.IMPORT_SUMMARY),
    "import_maildir": (imports.import_maildir, imports_sql.IMPORT_MAILDIR),
    "resume_import": (imports.resume_import, imports_sql.IMPORT_MAILDIR),
    "read_mail_table": (jobs.read_mail_table, jobs_sql.READ_MAIL_TABLE),
}

STREAM_CASES = {
    "stream_count_by_date": (streams.stream_count_by_date, archive_sql.COUNT_BY_DATE),
    "stream_hourly_volume": (streams.stream_hourly_volume, archive_sql.HOURLY_VOLUME),
    "stream_top_senders": (streams.stream_top_senders, archive_sql.TOP_SENDERS),
    "stream_thread_activity": (streams.stream_thread_activity, archive_sql.THREAD_ACTIVITY),
    "stream_received_by_period": (streams.stream_received_by_period,
                                  archive_sql.COUNT_RECEIVED_BY_PERIOD),
    "stream_drop_repeats": (streams.stream_drop_repeats, archive_sql.DISTINCT_ROWS),
    "stream_import_maildir": (streams.stream_import_maildir, imports_sql.IMPORT_MAILDIR),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    query, sql = CASES[name]
    base = data_path(folder)
    assert_same(query(spark, base), base, sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_final_result_matches_sql(spark, name):
    query, sql = STREAM_CASES[name]
    base = data_path("odd")
    assert_same(query(spark, base), base, sql)
