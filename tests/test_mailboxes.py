"""Mailbox owners and the per-folder share of mail they sent. Addresses are made up."""

from __future__ import annotations

from mailyard.operators.statistics import folder_sender_mix, mailbox_owners

ROWS = [
    # ann: a tie in her sent folders between ann@x.test (two spellings) and bob@x.test.
    ("ann", "_sent_mail", "Ann <ANN@x.test>"),
    ("ann", "sent", "ann@x.test"),
    ("ann", "sent_items", "bob@x.test"),
    ("ann", "sent_items", "Bob <bob@x.test>"),
    ("ann", "inbox", "bob@x.test"),
    ("ann", "inbox", None),
    ("ann", "inbox", "\"Lee, Ann\" <ann@x.test>"),
    # cy has no sent folder, so no owner.
    ("cy", "inbox", "cy@x.test"),
    ("cy", "projects/q4", None),
]


def test_owner_ties_go_to_the_smaller_address(spark):
    messages = spark.createDataFrame(ROWS, "person string, folder string, sender string")
    assert {tuple(r) for r in mailbox_owners(messages).collect()} == {("ann", "ann@x.test")}


def test_share_per_folder(spark):
    messages = spark.createDataFrame(ROWS, "person string, folder string, sender string")
    got = {(r["person"], r["folder"]): (r["owner"], r["messages"], r["from_owner"], r["owner_share"])
           for r in folder_sender_mix(messages).collect()}
    assert got == {
        ("ann", "_sent_mail"): ("ann@x.test", 1, 1, 1.0),
        ("ann", "sent"): ("ann@x.test", 1, 1, 1.0),
        ("ann", "sent_items"): ("ann@x.test", 2, 0, 0.0),
        ("ann", "inbox"): ("ann@x.test", 3, 1, 1 / 3),
        ("cy", "inbox"): (None, 1, 0, None),
        ("cy", "projects/q4"): (None, 1, 0, None),
    }
