"""Streams over files arriving in several batches, stopped and restarted part-way."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mailyard import schema
from mailyard.operators import statistics, transforms
from mailyard.plans import streams as plans
from mailyard.streaming import streams
from oracle import spark_rows
from datafolders import data_path


def split_table(name: str, folder: str, parts: int) -> list[str]:
    """Write the odd copy of a table as ``parts`` Parquet files in row order."""
    table = pq.read_table(os.path.join(data_path("odd"), f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


def arrive(paths: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for path in paths:
        os.link(path, os.path.join(inbox, os.path.basename(path)))


def test_counts_survive_a_restart_without_double_counting(spark, tmp_path):
    staged = split_table("parsed_messages", str(tmp_path), 4)
    inbox, target, checkpoint = (str(tmp_path / d) for d in ("inbox", "result", "checkpoint"))
    arrive(staged[:2], inbox)
    for _ in range(2):  # the second run finds nothing new and must change nothing
        counts, keys = streams.count_by_date_stream(
            streams.read_stream(spark, inbox, schema.MESSAGES, files_per_batch=1))
        streams.run_until_caught_up(streams.maintain_counts(counts, keys, target, checkpoint))
    arrive(staged[2:], inbox)
    counts, keys = streams.count_by_date_stream(
        streams.read_stream(spark, inbox, schema.MESSAGES, files_per_batch=1))
    streams.run_until_caught_up(streams.maintain_counts(counts, keys, target, checkpoint))
    whole = spark.read.parquet(os.path.join(data_path("odd"), "parsed_messages.parquet"))
    assert spark_rows(streams.read_counts(spark, target, keys).select("date", "n")) == spark_rows(
        statistics.count_by_date(whole))
    # A compacted copy holds one row per date and reads the same.
    compacted = str(tmp_path / "compacted")
    streams.compact_counts(spark, target, keys, compacted)
    assert spark.read.parquet(compacted).count() == spark.read.parquet(compacted).select("date").distinct().count()
    assert spark_rows(streams.read_counts(spark, compacted, keys).select("date", "n")) == spark_rows(
        statistics.count_by_date(whole))


def test_repeats_across_batches_are_dropped_once(spark, tmp_path):
    staged = split_table("parsed_messages", str(tmp_path), 3)
    inbox, target, checkpoint = (str(tmp_path / d) for d in ("inbox", "result", "checkpoint"))
    arrive(staged, inbox)
    # A whole file appended again after a restart.
    again = os.path.join(inbox, "part-999.parquet")
    os.link(staged[0], again)
    streams.run_until_caught_up(streams.drop_repeats(
        streams.read_stream(spark, inbox, schema.MESSAGES, files_per_batch=1), target, checkpoint))
    whole = spark.read.parquet(os.path.join(data_path("odd"), "parsed_messages.parquet"))
    kept = spark.read.parquet(target).select(*schema.MESSAGE_COLUMNS)
    assert spark_rows(kept) == spark_rows(whole.distinct())


def test_named_jobs_go_on_where_they_stopped(spark, tmp_path):
    staged = split_table("parsed_messages", str(tmp_path), 2)
    base, table = str(tmp_path), str(tmp_path / "parsed_messages.parquet")
    jobs = {plans.stream_count_by_date: statistics.count_by_date, plans.stream_drop_repeats: lambda m: m.distinct()}
    for arrived in ([staged[0]], [], [staged[1]]):
        arrive(arrived, table)
        whole = spark.read.parquet(table)
        for job, expected in jobs.items():
            found = job(spark, base, state=str(tmp_path / job.__name__))
            assert spark_rows(found) == spark_rows(expected(whole))
    for job in jobs:  # one batch for each file: the call without new files did nothing
        assert len(list((tmp_path / job.__name__ / "checkpoint" / "commits").glob("[0-9]*"))) == 2


def test_late_older_rows_never_replace_newer_versions(spark, tmp_path):
    inbox, target, checkpoint = (str(tmp_path / d) for d in ("inbox", "result", "checkpoint"))
    os.makedirs(inbox)
    t0 = dt.datetime(2001, 5, 1, tzinfo=dt.timezone.utc)
    batches = [
        [("m/ann/inbox/1.", t0, 3, b"old"), ("m/ann/inbox/2.", t0, 4, b"keep")],
        [("m/ann/inbox/1.", t0 + dt.timedelta(days=1), 3, b"new"),
         ("m/ann/inbox/3.", t0, 0, b"")],
        [("m/ann/inbox/1.", t0 - dt.timedelta(days=1), 5, b"late!"),
         ("m/ann/inbox/3.", t0 - dt.timedelta(days=9), 4, b"gone")],
    ]
    arrow_schema = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC")),
                              ("length", pa.int64()), ("raw", pa.binary())])
    for i, rows in enumerate(batches):
        columns = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(columns, arrow_schema)],
                                schema=arrow_schema), os.path.join(inbox, f"part-{i}.parquet"))
        files = streams.read_stream(spark, inbox, schema.MAIL_FILES, files_per_batch=1)
        streams.run_until_caught_up(streams.import_files(files, target, checkpoint))
    table = {r["path"]: bytes(r["raw"]) for r in streams.mail_table_view(spark, target).collect()}
    assert table == {"m/ann/inbox/1.": b"new", "m/ann/inbox/2.": b"keep"}


def test_streamed_import_equals_batch_import(spark, tmp_path):
    staged = split_table("mail_files", str(tmp_path), 3)
    inbox, target, checkpoint = (str(tmp_path / d) for d in ("inbox", "result", "checkpoint"))
    arrive(staged, inbox)
    files = streams.read_stream(spark, inbox, schema.MAIL_FILES, files_per_batch=1)
    streams.run_until_caught_up(streams.import_files(files, target, checkpoint))
    whole = spark.read.parquet(os.path.join(data_path("odd"), "mail_files.parquet"))
    expected = transforms.mails_from_files(whole).select("id", "path", "person", "folder", "raw")
    assert spark_rows(streams.mail_table_view(spark, target)) == spark_rows(expected)
    # The compacted copy holds one row per path and reads the same.
    compacted = str(tmp_path / "compacted")
    streams.compact_mail_versions(spark, target, compacted)
    stored = spark.read.parquet(compacted)
    assert stored.count() == stored.select("path").distinct().count()
    assert spark_rows(streams.mail_table_view(spark, compacted)) == spark_rows(expected)
