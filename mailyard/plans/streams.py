"""Streaming jobs over the tables of an archive folder, each run until it has caught up.

Each function streams one table of the folder (as files appear in it), runs until every
available file is processed, and returns the result table. Progress and results are
kept in ``state``. A call that names the same folder again goes on from there: finished
files are skipped, and only new ones are read. Without a name, a fresh folder below the
session's checkpoint root is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailyard import schema
from mailyard.session import scratch_path
from mailyard.streaming import streams


def table_glob(base: str, name: str) -> str:
    """A glob matching exactly ``<base>/<name>.parquet``, file or folder, for a stream source."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return streams.read_stream(spark, table_glob(base, "parsed_messages"), schema.MESSAGES)


def _places(spark: SparkSession, state: str | None) -> tuple[str, str]:
    """The result table and the stream checkpoint below ``state``."""
    root = (state or scratch_path(spark, "stream")).rstrip("/")
    return f"{root}/result", f"{root}/checkpoint"


def _counts(spark: SparkSession, aggregated, columns: list[str], state: str | None) -> DataFrame:
    counts, keys = aggregated
    target, checkpoint = _places(spark, state)
    streams.run_until_caught_up(streams.maintain_counts(counts, keys, target, checkpoint))
    return streams.read_counts(spark, target, keys, counts.schema).select(*columns)


def stream_count_by_date(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    return _counts(spark, streams.count_by_date_stream(_messages(spark, base)), ["date", "n"], state)


def stream_hourly_volume(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    return _counts(spark, streams.hourly_volume_stream(_messages(spark, base)), ["window_start", "n"], state)


def stream_top_senders(spark: SparkSession, base: str, k: int = 50, state: str | None = None) -> DataFrame:
    counts = _counts(spark, streams.sender_counts_stream(_messages(spark, base)), ["sender", "n"], state)
    return streams.top_from_counts(counts, k)


def stream_thread_activity(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    return _counts(spark, streams.thread_activity_stream(_messages(spark, base)),
                   ["grain", "thread", "sender", "n"], state)


def stream_received_by_period(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    return _counts(spark, streams.received_by_period_stream(_messages(spark, base)),
                   ["grain", "recipient", "year", "month", "n"], state)


def stream_drop_repeats(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    target, checkpoint = _places(spark, state)
    streams.run_until_caught_up(streams.drop_repeats(_messages(spark, base), target, checkpoint))
    return streams.read_result(spark, target, schema.MESSAGE_COLUMNS)


def stream_import_maildir(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    files = streams.read_stream(spark, table_glob(base, "mail_files"), schema.MAIL_FILES)
    target, checkpoint = _places(spark, state)
    streams.run_until_caught_up(streams.import_files(files, target, checkpoint))
    return streams.mail_table_view(spark, target)
