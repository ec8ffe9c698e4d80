"""Exported mbox files read back, pseudonyms that keep statistics, charts as shown, and topics."""

from __future__ import annotations

import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from datafolders import data_path
from mailbuilder import message
from mailyard import schema
from mailyard.operators import sharing, statistics, topics
from mailyard.plans import archive, jobs
from mailyard.sources import tables
from mailyard.sources.mbox import read_mbox, split_mbox
from oracle import spark_rows

SECRET = b"a secret made up for these tests"


def stored_mail(spark, rows):
    """Made-up stored mail from (folder, raw)."""
    return spark.createDataFrame([(f"m{i}", "ann", folder, None, raw, None) for i, (folder, raw) in enumerate(rows)],
                                 schema.MAIL_ROWS).withColumn("imported_at", F.timestamp_seconds(F.lit(981_173_106)))


def test_entries_are_ordered_and_quoted(spark):
    dated = "Date: Mon, 7 May 2001 09:05:00 +0000"
    rows = [("inbox", message(["From: Bob <bob@x.test>"], "From here\n>From there\n >From\r\nFrom \xff")),
            ("inbox", message(["From: Ann Lee <ann@x.test>", dated], "Hello")), ("inbox", b""), ("inbox", None), ("..", b"From x\n\nFrom")]
    mails = stored_mail(spark, rows)
    found = {(r.path, r.position): (r.id, bytes(r.entry)) for r in sharing.mbox_entries(mails).collect()}
    assert found == {
        ("mbox/ann/inbox/mail.mbox", 1): ("m1", b"From ann@x.test Mon May  7 09:05:00 2001\n" + rows[1][1]),
        ("mbox/ann/inbox/mail.mbox", 2): ("m0", b"From bob@x.test Sat Feb  3 04:05:06 2001\nFrom: Bob <bob@x.test>\n\n"
                                               b">From here\n>>From there\n >From\r\n>From \xc3\xbf"),
        ("mbox/ann/../mail.mbox", 1): ("m4", b"From MAILER-DAEMON Sat Feb  3 04:05:06 2001\n>From x\n\nFrom")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_files_hold_the_same_mail(spark, folder, scratch):
    mails = tables.read_mail_table(spark, tables.table_path(data_path(folder), "mail_rows"))
    entries = sharing.mbox_entries(mails)
    written = sharing.write_mbox(entries, f"file:{scratch}").collect()
    assert sum(r.entries for r in written) == entries.count() == mails.where("octet_length(raw) > 0").count()
    read = read_mbox(spark, f"{scratch}/mbox")
    back = {(r.person, r.folder, r.position): re.sub(rb"(?m)^>(>*From )", rb"\1", r.raw).removesuffix(b"\r") for r in read.collect()}
    sent = {(r.person, r.folder, r.position): bytes(r.raw).removesuffix(b"\r") for r in entries.join(
        mails.select("id", "person", "folder", "raw"), "id").collect()}
    sent = {key: re.sub(rb"(?m)^>(>*From )", rb"\1", raw) for key, raw in sent.items()}
    assert back == sent


def test_pseudonyms_are_keyed_digests(spark):
    rows = spark.createDataFrame([("Straße",), ("",), (None,)], "text string")
    digest = hmac.new(SECRET, "folder:Straße".encode(), hashlib.sha256).hexdigest()[:32]
    assert [r[0] for r in rows.select(sharing.pseudonym(F.col("text"), "folder", SECRET)).collect()] == [digest, "", None]
    with pytest.raises(ValueError):
        sharing.shareable_archive(rows, b"short")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statistics_of_a_shared_archive_stay(spark, folder):
    messages = tables.load(spark, data_path(folder), "parsed_messages")
    shared = sharing.shareable_archive(messages, SECRET)
    assert [(f.name, f.dataType) for f in shared.schema] == [(f.name, f.dataType) for f in messages.schema]
    for count in (statistics.count_by_size, statistics.count_by_period):
        assert spark_rows(count(shared)) == spark_rows(count(messages))
    for count in (statistics.count_by_thread, statistics.count_by_mailbox):
        assert sorted(r.n for r in count(shared).collect()) == sorted(r.n for r in count(messages).collect())
    texts = {t for r in shared.collect() for t in [*r[:5], *(r.recipients or []), r.subject]}
    assert all(t is None or re.fullmatch("(?:[0-9a-f]{32})?", t) for t in texts)
    again = archive.shareable_archive(spark, data_path(folder)).select("sender").distinct()
    assert again.where("sender != ''").join(shared, "sender").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_charts_as_shown(spark, folder):
    rows = archive.chart_display(spark, data_path(folder)).collect()
    plain = spark_rows(archive.chart_exports(spark, data_path(folder)))
    assert sum(plain.values()) == len(rows) and all(tuple(r)[:4] in plain for r in rows)
    for r in rows:
        ranking = r.chart in ("msg-sent", "msg-received", "msg-thread-length")
        assert r.shown_label == ("..." + r.label[-29:] if ranking and len(r.label) > 32 else r.label)
        assert r.shown_value == r.value / (1 if ranking else 10 if r.chart == "msg-by-size" else 1000)


def test_topics_follow_the_months(spark):
    subjects = {"Apr": "pipeline storage gas capacity delivery", "Jun": "football tickets stadium season player"}
    rows = [("inbox", message(["From: a@x.test", f"Date: {1 + i % 28} {month} 2001 10:00:00 +0000"],
                              " ".join(text.split()[i % 5:] + text.split()[:3]) + "\n> budget budget"))
            for month, text in subjects.items() for i in range(40)]
    found = topics.mail_topics(stored_mail(spark, rows), topics=2, shown_words=5).collect()
    assert {r.month.month for r in found} == {4, 6} and len(found) == 4
    best = {r.month.month: r for r in found if r.share > 0.7}
    assert set(best[4].words) == set(subjects["Apr"].split()) and set(best[6].words) == set(subjects["Jun"].split())
    assert abs(sum(r.messages for r in found) - 80) < 1e-6
    assert topics.mail_topics(stored_mail(spark, [("inbox", None), ("inbox", b"\n\n")])).count() == 0
