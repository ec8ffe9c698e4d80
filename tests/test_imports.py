"""Import, merge, resumable import and quarantine over the listing and stored mail tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mailbuilder import message
from mailyard import schema
from mailyard.operators.quality import quarantine_reasons, usable_messages
from mailyard.operators.transforms import mails_from_files
from mailyard.plans.imports import import_resumable, upsert_into, upsert_listing
from mailyard.plans.jobs import run_quarantine
from mailyard.sources import tables
from datafolders import data_path

ODD = data_path("odd")


def rows(df, *columns):
    return sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
                  for r in df.select(*columns).collect())


def test_upsert_keeps_untouched_rows_and_is_idempotent(spark, scratch):
    stored = tables.load(spark, ODD, "mail_rows").select("id", "person", "folder", "path", "raw")
    listing = tables.load(spark, ODD, "mail_files")
    target = os.path.join(scratch, "mail_table")
    upsert_into(spark, stored, listing, target)
    first = spark.read.parquet(target)
    listed = listing.select("path").distinct()
    untouched = stored.join(listed, "path", "left_anti")
    assert first.join(listed, "path", "left_anti").count() == untouched.count()
    assert first.join(listed, "path").count() == mails_from_files(listing).count()
    columns = ["id", "person", "folder", "path", "raw"]
    before = rows(first, *columns)
    upsert_into(spark, spark.read.parquet(target), listing, target)
    assert rows(spark.read.parquet(target), *columns) == before


def test_upsert_reuses_the_smallest_id_of_equal_bytes(spark):
    stored = spark.createDataFrame(
        [("b", "p", "f", "x/p/f/1", b"same"), ("a", "p", "f", "x/p/f/1", b"same"),
         ("c", "p", "f", "x/p/f/2", b"old")], "id string, person string, folder string, path string, raw binary")
    listing = spark.createDataFrame(
        [("x/p/f/1", None, 4, b"same"), ("x/p/f/2", None, 3, b"new")],
        "path string, modified_at timestamp, length long, raw binary")
    merged = {r["path"]: r["id"] for r in upsert_listing(stored, listing).collect()}
    assert merged["x/p/f/1"] == "a"
    assert merged["x/p/f/2"] not in {"a", "b", "c"}


def test_resumable_import_after_interruption(spark, scratch):
    listing = tables.load(spark, ODD, "mail_files")
    target = os.path.join(scratch, "mail_table")
    assert import_resumable(spark, listing, target, buckets=8, chunks=4, max_chunks=2) == 3
    # Simulate a chunk cut off half-way: a stray partial file inside an unfinished bucket.
    partial = mails_from_files(listing).limit(3).select("id", "path", "person", "folder", "raw")
    partial.write.mode("append").parquet(os.path.join(target, "bucket=3"))
    assert import_resumable(spark, listing, target, buckets=8, chunks=4) == 2
    assert import_resumable(spark, listing, target, buckets=8, chunks=4) == 0
    expected = mails_from_files(listing)
    columns = ["id", "path", "person", "folder", "raw"]
    assert rows(spark.read.parquet(target), *columns) == rows(expected, *columns)


def test_quarantine_reasons(spark):
    raws = [
        None,
        b"",
        message(["From: a@x.test", "To: b@x.test", "Date: Mon, 14 May 2001 16:39:00 -0700"], "ok"),
        message(["To: b@x.test"], "no sender, no date"),
        message(["From: a@x.test", 'To: "open <b@x.test>', "Date: 1 Jan 2001 00:00:00 +0000"], ""),
        message(["From: a@x.test", "Date: 1 Jan 2001 00:00:00 +0000"], "no To header is fine"),
    ]
    mails = spark.createDataFrame([(f"m{i}", "p", "f", raw) for i, raw in enumerate(raws)],
                                  "id string, person string, folder string, raw binary")
    found = sorted((r["id"], r["reason"]) for r in quarantine_reasons(mails).collect())
    assert found == [("m0", "no_raw"), ("m1", "no_raw"), ("m3", "no_date"), ("m3", "no_sender"),
                     ("m4", "bad_recipients")]
    assert sorted(r["id"] for r in usable_messages(mails).collect()) == ["m2", "m5"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_job_writes_both_tables_from_one_parse(spark, scratch, folder):
    source = tables.table_path(data_path(folder), "mail_rows")
    run_quarantine(spark, source, f"{scratch}/quarantined", f"{scratch}/messages")
    mails = spark.read.schema(schema.MAIL_ROWS).parquet(source)
    quarantined = spark.read.parquet(f"{scratch}/quarantined")
    kept = spark.read.parquet(f"{scratch}/messages")
    assert sorted(quarantined.collect()) == sorted(quarantine_reasons(mails).collect())
    assert sorted(kept.collect()) == sorted(usable_messages(mails).collect())
    # Every stored mail is either kept or quarantined, never both.
    held = {r["id"] for r in quarantined.select("id").collect()}
    ids = {r["id"] for r in kept.select("id").collect()}
    assert not held & ids and held | ids == {r["id"] for r in mails.select("id").collect()}
