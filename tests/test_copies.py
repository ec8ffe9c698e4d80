"""Received counts over To, Cc and Bcc, read from raw headers.

All names, addresses and messages are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailbuilder import mails, message
from mailyard.operators.statistics import count_received, count_received_with_copies
from mailyard.operators.transforms import copy_recipients, parse_messages
from mailyard.plans import jobs
from datafolders import data_path

RAWS = [
    message(["From: ann@example.com", "To: Bob <bob@example.com>, cy@example.com",
             "Cc: \"Doe, Dee\" <dee@example.com>,\r\n\tbob@example.com", "X-Cc: eve@example.com"],
            "Cc: quoted@example.com\n"),
    message(["From: bob@example.com", "to: ann@example.com", "cc: ann@example.com",
             "CC: cy@example.com", "Bcc: eve@example.com, eve@example.com"]),
    # An unbalanced quote empties the Cc list only; To still counts.
    message(["From: cy@example.com", "To: dee@example.com", "Cc: \"Broken <x@example.com>"]),
    message(["From: dee@example.com", "Subject: no receivers"]),
    b"",
    None,
]


def test_each_kind_follows_the_to_rule(spark):
    got = {tuple(r) for r in count_received_with_copies(copy_recipients(mails(spark, RAWS))).collect()}
    assert got == {
        ("bob@example.com", 1, 1, 0, 2),
        ("cy@example.com", 1, 1, 0, 2),
        ("dee@example.com", 1, 1, 0, 2),
        ("ann@example.com", 1, 1, 0, 2),
        ("eve@example.com", 0, 0, 2, 2),
    }


def test_entries_keep_header_order(spark):
    rows = copy_recipients(mails(spark, RAWS[:1])).collect()
    assert [(r["kind"], r["recipient"]) for r in rows] == [
        ("to", "bob@example.com"), ("to", "cy@example.com"),
        ("cc", "dee@example.com"), ("cc", "bob@example.com")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_to_counts_equal_the_received_statistic(spark, folder):
    base = data_path(folder)
    copies = jobs.count_received_with_copies(spark, base)
    assert copies.where(F.col("n") != F.col("to_n") + F.col("cc_n") + F.col("bcc_n")).count() == 0
    got = {r["recipient"]: r["to_n"] for r in copies.where(F.col("to_n") > 0).collect()}
    expected = {r["recipient"]: r["n"]
                for r in count_received(parse_messages(jobs.read_mail_table(spark, base))).collect()}
    assert got == expected
    assert copies.where(F.col("cc_n") > 0).count() > 0
