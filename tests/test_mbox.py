"""Splitting mbox archives. Messages and addresses are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from mailyard.operators.statistics import count_sent
from mailyard.operators.transforms import parse_messages
from mailyard.sources.mbox import mbox_mail_rows, split_mbox

ENVELOPE_A = b"From a@x.test Mon Jan  1 00:00:00 2001"
ENVELOPE_B = b"From b@x.test Tue Jan  2 00:00:00 2001"


def files(spark, *contents):
    rows = [(f"mbox/ann/inbox/{i}.mbox", raw) for i, raw in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, raw binary")


def split(spark, *contents):
    return [(r["position"], bytes(r["raw"])) for r in
            split_mbox(files(spark, *contents)).orderBy("path", "position").collect()]


def test_two_messages_with_escaped_from_line(spark):
    raw = (ENVELOPE_A + b"\nFrom: a@x.test\n\nhello\n>From q\n" + ENVELOPE_B +
           b"\nFrom: b@x.test\n\nbye\n")
    assert split(spark, raw) == [
        (1, b"From: a@x.test\n\nhello\n>From q"),
        (2, b"From: b@x.test\n\nbye\n")]


def test_crlf_preamble_and_missing_final_newline(spark):
    raw = (b"junk before\r\n" + ENVELOPE_A + b"\r\nFrom: a@x.test\r\n\r\nbody\r\n" + ENVELOPE_B +
           b"\r\nFrom: b@x.test\r\n\r\nend")
    assert split(spark, raw) == [
        (1, b"From: a@x.test\r\n\r\nbody"),
        (2, b"From: b@x.test\r\n\r\nend")]


def test_empty_file_and_identical_messages(spark):
    same = ENVELOPE_A + b"\nFrom: a@x.test\n\nsame\n"
    assert split(spark, b"") == []
    assert [p for p, _ in split(spark, same + same)] == [1, 2]


def test_empty_messages_keep_their_position(spark):
    raw = ENVELOPE_A + b"\n" + ENVELOPE_B + b"\nFrom: b@x.test\n\nbye\n" + ENVELOPE_A
    assert split(spark, raw) == [(2, b"From: b@x.test\n\nbye")]


def test_labels_come_from_the_mbox_path(spark):
    row = split_mbox(files(spark, ENVELOPE_A + b"\nx")).first()
    assert (row["person"], row["folder"]) == ("ann", "inbox")


def test_latin1_bytes_are_kept(spark):
    raw = ENVELOPE_A + b"\nSubject: caf\xe9\n\n\xe9\xff\n"
    assert split(spark, raw) == [(1, b"Subject: caf\xe9\n\n\xe9\xff\n")]


def test_same_counts_from_mbox_and_from_single_files(spark):
    messages = [f"From: u{i % 3}@x.test\nTo: v@x.test\n\nbody {i}\n".encode() for i in range(7)]
    mbox = b"".join(ENVELOPE_A + b"\n" + m for m in messages)
    from_mbox = count_sent(parse_messages(mbox_mail_rows(split_mbox(files(spark, mbox)))))
    singles = spark.createDataFrame([(f"m{i}", "ann", "inbox", m) for i, m in enumerate(messages)],
                                    "id string, person string, folder string, raw binary")
    from_files = count_sent(parse_messages(singles))
    assert sorted(from_mbox.collect()) == sorted(from_files.collect())
    ids = mbox_mail_rows(split_mbox(files(spark, mbox))).select("id").distinct().count()
    assert ids == 7
