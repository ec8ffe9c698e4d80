"""Key/count files and report CSVs read back with the right order, keys and quoting."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from mailyard.operators.reports import CHARTS
from mailyard.sinks import write_charts, write_counts, write_report
from datafolders import data_path


def read_lines(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines += handle.read().splitlines()
    return lines


def test_text_keys_sort_bytewise_and_existing_output_fails(spark, scratch):
    counts = spark.createDataFrame([("MONTH:2-2001", 3), ("MONTH:10-2001", 1), ("YEAR:2001", 4)],
                                   "key string, n long")
    out = os.path.join(scratch, "counts")
    write_counts(counts, out)
    assert read_lines(out) == ["MONTH:10-2001\t1", "MONTH:2-2001\t3", "YEAR:2001\t4"]
    with pytest.raises(Exception):
        write_counts(counts, out)


def test_numeric_keys_sort_by_value(spark, scratch):
    counts = spark.createDataFrame([("140", 1), ("20", 2), ("0", 9)], "key string, n long")
    out = os.path.join(scratch, "sizes")
    write_counts(counts, out, numeric_keys=True)
    assert read_lines(out) == ["0\t9", "20\t2", "140\t1"]


def test_report_csv_round_trip_with_quotes_and_commas(spark, scratch):
    # Made-up names with the characters that need quoting.
    names = ['"Doe, J" <j@x.test>', "plain@x.test", " spaced ", 'say "hi"\t']
    report = spark.createDataFrame([(i + 1, n, 10 - i) for i, n in enumerate(names)],
                                   "position int, name string, value long")
    out = os.path.join(scratch, "report.csv")
    write_report(report, out, "name")
    part = glob.glob(os.path.join(out, "part-*"))
    assert len(part) == 1
    with open(part[0], newline="", encoding="utf-8") as handle:
        rows = list(csv.reader(handle))
    assert rows[0] == ["name", "value"]
    assert rows[1:] == [[n, str(10 - i)] for i, n in enumerate(names)]


def test_every_chart_is_written(spark, scratch):
    messages = spark.read.parquet(os.path.join(data_path("sf0.001"), "parsed_messages.parquet"))
    written = write_charts(messages, scratch)
    assert written == list(CHARTS)
    for chart, (_, first) in CHARTS.items():
        with open(glob.glob(os.path.join(scratch, f"{chart}.csv", "part-*"))[0], encoding="utf-8") as h:
            assert h.readline().strip() == f"{first},value"
