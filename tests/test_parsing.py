"""Header parsing rules on hand-made messages, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailbuilder import mails, message
from mailyard.functions.subjects import thread_of
from mailyard.operators.transforms import parse_messages


def parse_one(spark, raw: bytes) -> dict:
    rows = parse_messages(mails(spark, [raw])).withColumn(
        "sent_epoch", F.unix_seconds("sent_at")).collect()
    assert len(rows) == 1
    return rows[0].asDict()


@pytest.mark.parametrize("subject, thread", [
    ("Re: Re: a", "a"),
    ("Re: a\t", "a"),
    ("[l] Re: [m]b ", "b"),
    ("Re: RE: a", "RE: a"),
    ("RE: a", "RE: a"),
    ("Fwd: Re: a", "Fwd: Re: a"),
    ("a Re: b", "a Re: b"),
    ("[open a", "[open a"),
    (" Re: a", "Re: a"),
    ("Re:", ""),
    (None, ""),
    ("[a][b] Topic 7", "Topic 7"),
    ("Test", "Test"),
])
def test_thread_rule(spark, subject, thread):
    df = spark.createDataFrame([(subject,)], "subject string")
    assert df.select(thread_of(F.col("subject"))).first()[0] == thread


def test_thread_rule_survives_many_stacked_prefixes(spark):
    subject = "Re: " * 20000 + "[x] deep"
    df = spark.createDataFrame([(subject,)], "subject string")
    assert df.select(thread_of(F.col("subject"))).first()[0] == "deep"


@pytest.mark.parametrize("from_header, sender", [
    ("From: a@x.test, b@x.test", "a@x.test"),
    ("From: <a@x.test>", "a@x.test"),
    ("From: a@x.test (Ann)", "Ann <a@x.test>"),
    ("From: Ann Lee <a@x.test>", "Ann Lee <a@x.test>"),
    ('From: "Ann Lee" <a@x.test>', "Ann Lee <a@x.test>"),
    ('From: "Doe, Cy" <cy@x.test>', '"Doe, Cy" <cy@x.test>'),
    ('From: "J. Doe" <j@x.test>', '"J. Doe" <j@x.test>'),
    ('From: "open <a@x.test>', None),
    ("From: a@x.test>", None),
    ("from: A@X.TEST", "A@X.TEST"),
])
def test_sender_rendering(spark, from_header, sender):
    raw = message([from_header, "To: b@x.test", "Subject: s"], "body")
    assert parse_one(spark, raw)["sender"] == sender


def test_sender_falls_back_to_sender_header(spark):
    raw = message(["Sender: s@x.test", "To: b@x.test"], "body")
    assert parse_one(spark, raw)["sender"] == "s@x.test"


def test_no_from_and_no_sender_gives_null(spark):
    assert parse_one(spark, message(["To: b@x.test"], "x"))["sender"] is None


def test_recipients_from_every_to_header_in_order(spark):
    raw = message(["From: a@x.test", "to: a@x.test", "X-To: decoy@x.test", "To: b@x.test",
                   "Cc: c@x.test"], "To: body@x.test")
    assert parse_one(spark, raw)["recipients"] == ["a@x.test", "b@x.test"]


def test_recipients_keep_repeats_and_drop_display_names(spark):
    raw = message(['To: Bob <b@x.test>, b@x.test,\n\t"Doe, J" <j@x.test>, a@x.test (Ann)'], "")
    assert parse_one(spark, raw)["recipients"] == [
        "b@x.test", "b@x.test", "j@x.test", "a@x.test"]


def test_unbalanced_recipient_list_is_empty_and_nothing_else_changes(spark):
    raw = message(["From: a@x.test", 'To: a@x.test, "open <b@x.test>', "Subject: kept",
                   "Date: Mon, 14 May 2001 16:39:00 -0700"], "abc")
    row = parse_one(spark, raw)
    assert row["recipients"] == []
    assert (row["sender"], row["subject"], row["size_bytes"]) == ("a@x.test", "kept", 3)
    assert row["sent_at"] is not None


def test_missing_to_gives_empty_list(spark):
    assert parse_one(spark, message(["From: a@x.test"], "x"))["recipients"] == []


def test_encoded_subject_is_decoded(spark):
    raw = message(["Subject: =?UTF-8?Q?Re:_caf=C3=A9?="], "x")
    row = parse_one(spark, raw)
    assert row["subject"] == "Re: café"
    df = spark.createDataFrame([(row["subject"],)], "subject string")
    assert df.select(thread_of(F.col("subject"))).first()[0] == "café"


def test_base64_subject_with_crlf(spark):
    raw = message(["Subject: =?utf-8?B?w7xiZXIgYWxsZXM=?="], "x", newline="\r\n")
    assert parse_one(spark, raw)["subject"] == "über alles"


def test_plain_subject_keeps_trailing_whitespace(spark):
    assert parse_one(spark, message(["Subject: Budget\t"], "x"))["subject"] == "Budget\t"


def test_folded_subject_is_joined(spark):
    raw = message(["Subject: long", "\tsubject"], "x")
    assert parse_one(spark, raw)["subject"] == "long\tsubject"


def utc(*parts) -> int:
    return int(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("date, expected", [
    ("Mon, 14 May 2001 16:39:00 -0700 (PDT)", utc(2001, 5, 14, 23, 39)),
    ("14 May 01 16:39 -0700", utc(2001, 5, 14, 23, 39)),
    ("14 Jul 2001 12:00:00 PST", utc(2001, 7, 14, 20, 0)),
    ("5 Mar 2001 07:00:47 PDT", utc(2001, 3, 5, 14, 0, 47)),
    ("Sun, 1 Oct 2000 00:00:00 +0000", utc(2000, 10, 1)),
    ("25 Oct 99 5:24 -0800", utc(1999, 10, 25, 13, 24)),
    ("Wed, 15 Jan 1997 19:54:46 +0530", utc(1997, 1, 15, 14, 24, 46)),
    ("Tue, 10 Apr 1979 00:52:06 -0600 (CST)", utc(1979, 4, 10, 6, 52, 6)),
    ("junk", None),
    ("TBD", None),
    ("0", None),
    ("31 Feb 2001 01:00:00 +0000", None),
    ("Mon, 99 Foo 2001 25:61:00", None),
    ("sometime next week", None),
])
def test_dates(spark, date, expected):
    assert parse_one(spark, message([f"Date: {date}"], "x"))["sent_epoch"] == expected


def test_size_counts_bytes_after_the_header_block(spark):
    assert parse_one(spark, message(["From: a@x.test"], "é" * 3))["size_bytes"] == 6
    assert parse_one(spark, message(["From: a@x.test"], b"\xe9"))["size_bytes"] == 1
    assert parse_one(spark, message(["From: a@x.test"], "a\r\nb", newline="\r\n"))["size_bytes"] == 4


def test_headers_without_blank_line(spark):
    row = parse_one(spark, b"From: a@x.test\nSubject: only headers\n")
    assert (row["sender"], row["subject"], row["size_bytes"]) == ("a@x.test", "only headers", 0)


def test_message_starting_with_blank_line_has_no_headers(spark):
    row = parse_one(spark, b"\nFrom: a@x.test\n\nbody")
    assert row["sender"] is None and row["size_bytes"] == len(b"From: a@x.test\n\nbody")


def test_long_header_block_beyond_the_search_window(spark):
    recipients = ", ".join(f"r{i}@x.test" for i in range(3000))
    raw = message(["From: a@x.test", f"To: {recipients}"], "tail")
    row = parse_one(spark, raw)
    assert len(row["recipients"]) == 3000 and row["size_bytes"] == 4


def test_quoted_headers_in_body_are_ignored(spark):
    raw = message(["Subject: real"], "From: fake@x.test\nSubject: fake")
    row = parse_one(spark, raw)
    assert row["sender"] is None and row["subject"] == "real"


def test_message_id_is_trimmed(spark):
    assert parse_one(spark, message(["Message-ID:  <m1@x.test>  "], ""))["message_id"] == "<m1@x.test>"


def test_empty_and_null_raw_are_skipped(spark):
    assert parse_messages(mails(spark, [None, b"", b" "])).count() == 1


def test_arbitrary_bytes_never_fail(spark):
    import random
    rng = random.Random(5)
    raws = [bytes(rng.randrange(256) for _ in range(rng.randrange(0, 400))) for _ in range(200)]
    raws += [b"From: \xff\xfe<a@x>\nTo: \x00\nDate: \xe9\n\n\xe9"]
    assert parse_messages(mails(spark, raws)).count() == sum(1 for r in raws if r)
