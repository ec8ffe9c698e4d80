"""A hand-written eight-file archive read from disk, with exact expected statistics.

All names, addresses and messages are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mailbuilder import message
from mailyard.operators import statistics as S
from mailyard.operators import transforms
from mailyard.plans.imports import import_listing, summarize_import
from mailyard.sources import tables
from mailyard.sources.maildir import read_maildir

ANN, BOB, CY, DEE, EVE = (f"{n}@example.com" for n in ("ann", "bob", "cy", "dee", "eve"))

FILES = {
    "ann/sent/1.": message([f"From: {ANN}", f"To: {BOB}", "Date: Mon, 14 May 2001 16:39:00 -0700 (PDT)",
                            "Subject: Budget"], "x" * 10),
    "bob/_sent_mail/1.": message([f"From: {BOB}", f"To: {ANN},\r\n\t\"Doe, Cy\" <{CY}>",
                                  "Date: Tue, 15 May 2001 09:00:00 +0000", "Subject: Re: Budget"],
                                 "x" * 20479, newline="\r\n"),
    "ann/sent/2.": message([f"From: Ann Lee <{ANN}>", f"To: {BOB}, {BOB}", f"Cc: {DEE}", f"X-To: {EVE}",
                            "Date: 31 Dec 2000 23:30:00 -0800", "Subject: [fin] Re: Re: Budget"],
                           "é" * 10240),
    "ann/projects/q4/1.": message([f"From: {ANN}", "To: Bob@example.com",
                                   "Date: Sun, 1 Oct 2000 00:00:00 +0000", "Subject: RE: Budget"],
                                  "x" * 40960),
    "ann/inbox/1.": message([f"To: {ANN}", "Date: Sat, 3 Feb 2001 12:00:00 +0000", "Subject: Budget"],
                            "From: z"),
    "cy/drafts/1.": message([f"From: {CY}", "Date: Sat, 3 Feb 2001 12:30:00 +0000", "Subject: Re:"], ""),
    "cy/sent/1.": message([f"From: {CY}", f"To: {ANN}", "Subject: FW: Budget"], "x" * 5),
    "cy/sent/2.": b"",
}
# Oddly named files that must be read too.
EXTRA = {
    "ann/a/b/.Sent/1.": message([f"From: {ANN}"], "x"),
    "ann/cur/1:2,S": message([f"From: {ANN}"], "x"),
}


def write_tree(root, files):
    for relative, raw in files.items():
        path = os.path.join(root, "maildir", relative)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(raw)
    return os.path.join(root, "maildir")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    root = write_tree(str(tmp_path_factory.mktemp("tree")), FILES)
    listing = read_maildir(spark, root).cache()
    target = str(tmp_path_factory.mktemp("table") / "mail_table")
    summary = import_listing(listing, target).first()
    messages = transforms.parse_messages(tables.read_mail_table(spark, target)).cache()
    return listing, summary, messages, target


def as_dict(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r["n"] for r in df.collect()}


def test_listing_reads_every_file(archive):
    listing, _, _, _ = archive
    assert listing.count() == 8
    assert listing.where(F.col("length") == F.octet_length("raw")).count() == 8


def test_import_summary(archive):
    _, summary, _, _ = archive
    assert (summary["total"], summary["imported"], summary["failed"]) == (8, 7, 1)


def test_labels_count_from_the_end(spark, archive):
    _, _, _, target = archive
    labels = {r["path"].split("maildir/")[1]: (r["person"], r["folder"])
              for r in spark.read.parquet(target).collect()}
    assert labels["bob/_sent_mail/1."] == ("bob", "_sent_mail")
    assert labels["ann/projects/q4/1."] == ("projects", "q4")


def test_a_second_import_replaces_the_first(spark, archive, tmp_path):
    listing, _, _, target = archive
    import_listing(listing.where(F.col("path").contains("/cy/")), target)
    assert spark.read.parquet(target).count() == 2
    import_listing(listing, target)
    assert spark.read.parquet(target).count() == 7


def test_size(archive):
    assert as_dict(S.count_by_size(archive[2]), "size_kb") == {0: 4, 20: 1, 40: 1}


def test_threads(archive):
    m = archive[2]
    assert as_dict(S.count_by_thread(m), "thread") == {"Budget": 4, "RE: Budget": 1, "FW: Budget": 1}
    assert as_dict(S.count_by_thread_sender(m), "thread", "sender") == {
        ("Budget", ANN): 1, ("Budget", BOB): 1, ("Budget", f"Ann Lee <{ANN}>"): 1,
        ("RE: Budget", ANN): 1, ("FW: Budget", CY): 1}


def test_time_periods(archive):
    m = archive[2]
    assert as_dict(S.count_by_year(m), "year") == {2000: 1, 2001: 5}
    assert as_dict(S.count_by_month(m), "year", "month") == {
        (2000, 10): 1, (2001, 1): 1, (2001, 2): 2, (2001, 5): 2}
    dates = {str(k): v for k, v in as_dict(S.count_by_date(m), "date").items()}
    assert dates == {"2001-02-03": 2, "2000-10-01": 1, "2001-01-01": 1, "2001-05-14": 1,
                     "2001-05-15": 1}
    assert as_dict(S.count_by_weekday(m), "day_of_week") == {1: 1, 2: 2, 3: 1, 7: 2}
    assert as_dict(S.count_by_hour(m), "hour") == {12: 2, 0: 1, 7: 1, 9: 1, 23: 1}


def test_sent_and_received(archive):
    m = archive[2]
    assert as_dict(S.count_sent(m), "sender") == {ANN: 2, CY: 2, BOB: 1, f"Ann Lee <{ANN}>": 1}
    assert as_dict(S.count_received(m), "recipient") == {ANN: 3, BOB: 3, "Bob@example.com": 1, CY: 1}


def test_per_person_periods(archive):
    m = archive[2]
    sent = as_dict(S.count_sent_by_period(m), "grain", "sender", "year", "month")
    assert {k[1:]: v for k, v in sent.items() if k[0] == "MONTH"} == {
        (ANN, 2000, 10): 1, (ANN, 2001, 5): 1, (f"Ann Lee <{ANN}>", 2001, 1): 1,
        (BOB, 2001, 5): 1, (CY, 2001, 2): 1}
    assert {k[1:3]: v for k, v in sent.items() if k[0] == "YEAR"} == {
        (ANN, 2000): 1, (ANN, 2001): 1, (f"Ann Lee <{ANN}>", 2001): 1, (BOB, 2001): 1, (CY, 2001): 1}
    received = as_dict(S.count_received_by_period(m), "grain", "recipient", "year", "month")
    assert {k[1:]: v for k, v in received.items() if k[0] == "MONTH"} == {
        (BOB, 2001, 1): 2, ("Bob@example.com", 2000, 10): 1, (ANN, 2001, 2): 1, (ANN, 2001, 5): 1,
        (BOB, 2001, 5): 1, (CY, 2001, 5): 1}
    assert {k[1:3]: v for k, v in received.items() if k[0] == "YEAR"} == {
        ("Bob@example.com", 2000): 1, (ANN, 2001): 2, (BOB, 2001): 3, (CY, 2001): 1}


def test_hidden_and_colon_names_are_read(spark, tmp_path):
    root = write_tree(str(tmp_path), EXTRA)
    listing = read_maildir(spark, root)
    names = sorted(r["path"].split("maildir/")[1] for r in listing.collect())
    assert names == sorted(EXTRA)
    assert summarize_import(listing).first()["imported"] == 2


def test_empty_tree_gives_empty_statistics(spark, tmp_path):
    os.makedirs(tmp_path / "maildir")
    listing = read_maildir(spark, str(tmp_path / "maildir"))
    row = summarize_import(listing).first()
    assert (row["total"], row["imported"], row["failed"]) == (0, 0, 0)


def test_listing_matches_a_walk_of_a_deep_uneven_tree(spark, tmp_path):
    # One large mailbox with many nested folders beside small ones; contents are made up.
    files = {f"big/f{i}/sub{i % 3}/{j}.": f"m{i}-{j}".encode() for i in range(12) for j in range(4)}
    files.update({"small/inbox/1.": b"x", "small/.hidden/a/b/c/2.": b"", "solo/cur/9:2,S": b"yz"})
    root = write_tree(str(tmp_path), files)
    expected = {}
    for folder, _dirs, names in os.walk(root):
        for name in names:
            path = os.path.join(folder, name)
            with open(path, "rb") as handle:
                expected[path] = handle.read()
    got = {r["path"]: (r["raw"], r["length"]) for r in read_maildir(spark, root).collect()}
    assert {p: raw for p, (raw, _) in got.items()} == expected
    assert all(len(raw) == length for raw, length in got.values())


def test_file_contents_are_returned_in_bounded_batches(tmp_path, monkeypatch):
    import datetime as dt

    import pyarrow as pa

    from mailyard.sources import maildir
    # Made-up file contents of growing size.
    paths = []
    for i in range(7):
        path = tmp_path / f"{i}."
        path.write_bytes(bytes([65 + i]) * (10 * i))
        paths.append(str(path))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(paths), pa.array([dt.datetime(2001, 1, 1)] * 7, pa.timestamp("us")),
         pa.array([10 * i for i in range(7)], pa.int64())], names=["path", "modified_at", "length"])
    monkeypatch.setattr(maildir, "_READ_BATCH_BYTES", 25)
    out = list(maildir._read(iter([batch])))
    assert len(out) > 1
    rows = [row for b in out for row in zip(*[b.column(i).to_pylist() for i in range(4)])]
    assert [(r[0], r[2], r[3]) for r in rows] == [(p, 10 * i, bytes([65 + i]) * (10 * i))
                                               for i, p in enumerate(paths)]
