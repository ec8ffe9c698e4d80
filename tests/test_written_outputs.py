"""The folder jobs write the outputs their jobs promise, equal to the rows they return."""

from __future__ import annotations

import glob
import os

from mailyard.plans import archive, imports, jobs
from mailyard.session import checkpoint_root
from datafolders import data_path

BASE = data_path("sf0.001")


def newest(spark, prefix: str) -> str:
    root = checkpoint_root(spark).removeprefix("file:")
    found = glob.glob(os.path.join(root, prefix + "-*"))
    return max(found, key=os.path.getmtime)


def test_size_job_writes_numeric_key_lines(spark):
    rows = jobs.msg_by_size(spark, BASE).collect()
    lines = [line.value for line in spark.read.text(newest(spark, "msgBySize")).collect()]
    expected = [f"{r['key']}\t{r['n']}" for r in sorted(rows, key=lambda r: int(r["key"]))]
    assert lines == expected


def test_sender_report_writes_its_csv(spark):
    rows = archive.top_senders(spark, BASE).orderBy("position").collect()
    csv = (spark.read.option("header", True).option("escape", '"')
           .csv(os.path.join(newest(spark, "reports"), "top_senders.csv")).collect())
    assert [(r["name"], int(r["value"])) for r in csv] == [(r["name"], r["value"]) for r in rows]


def test_parse_stores_the_messages_table(spark):
    stored = jobs.parse_mail_table(spark, BASE)
    assert stored.inputFiles() and sorted(stored.collect()) == sorted(
        jobs.parsed_mail_table(spark, BASE).collect())


def test_mbox_import_writes_mail_rows(spark):
    messages = imports.import_mbox(spark, BASE)
    table = spark.read.parquet(newest(spark, "mail_table"))
    assert table.columns == ["id", "person", "folder", "path", "raw"]
    assert sorted(bytes(r["raw"]) for r in table.collect()) == sorted(
        bytes(r["raw"]) for r in messages.collect())
