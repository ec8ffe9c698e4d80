"""The full-text index: words of made-up raw messages, and lookups that read little of it."""

from __future__ import annotations

import re
from collections import Counter

from datafolders import data_path
from mailbuilder import mails, message
from mailyard.operators import search
from mailyard.plans import jobs


def words(spark, *raws):
    found = [Counter() for _ in raws]
    for row in search.message_words(mails(spark, list(raws))).collect():
        found[int(row.id[1:])][row.word] += row.n
    return found


def test_words_of_plain_and_encoded_bodies(spark):
    multipart = message(["Subject: =?ISO-8859-1?Q?Caf=E9?= plan", "Content-Type: multipart/mixed; boundary=\"cut\""], (
        "preamble\n--cut\nContent-Type: text/plain; charset=iso-8859-1\nContent-Transfer-Encoding: quoted-printable\n\nna=EFve soft=\nware\n"
        "--cut\nContent-Type: text/html\n\n<b>markup</b>\n--cut\nContent-Type: text/plain\nContent-Disposition: attachment\n\nattached\n"
        "--cut\nContent-Type: text/plain\nContent-Transfer-Encoding: base64\n\naGlkZGVuIHdvcmRz\n"
        "--cut\nContent-Type: message/rfc822\n\nSubject: inner\n\nforwarded\n--cut--\nepilogue\n"))
    found = words(
        spark, message(["subject: E-mail's E-MAIL", "From: ann@x.test"], "Plan 42\n> Subject: quoted\r\n"), multipart,
        message(["Subject: broken", "no colon here", "Content-Type: text/plain; charset=none"], b"kept \xff\xfebytes"),
        b"Subject: no body at all", message(["Content-Type: text/html"], "<p>markup</p>"), b"", None)
    assert found[0] == Counter({"e": 2, "mail": 2, "s": 1, "plan": 1, "42": 1, "subject": 1, "quoted": 1})
    assert found[1] == Counter(["café", "plan", "naïve", "software", "hidden", "words"])
    assert found[2] == Counter(["broken", "kept", "bytes"])
    assert found[3] == Counter(["no", "body", "at", "all"])
    assert not found[4] and not found[5] and not found[6]


def test_words_are_counted_where_they_meet(spark):
    counted = search.message_words(mails(spark, [message(["Subject: plan"], "plan")]))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    # Rows move before any are counted, so no task holds the words of all mail that it reads.
    assert "partial_count" in plan and "partial_count" not in plan[plan.index("Exchange"):]
    assert [tuple(r) for r in counted.collect()] == [("plan", "m0", 2)]


def test_lookup_reads_one_shelf(spark, scratch):
    index = jobs.search_index(spark, data_path("sf0.01")).persist()
    search.write_index(index, f"{scratch}/index")
    word = index.groupBy("word").count().orderBy("count", ascending=False).first()["word"]
    found = search.find_word(spark, f"{scratch}/index", word.upper())
    assert sorted(found.collect()) == sorted(index.where(index.word == word).collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*shelf", plan) and re.search(r"PushedFilters: \[[^]]*EqualTo\(word", plan)
    opened = {row.file.split("shelf=")[1].split("/")[0] for row in found.selectExpr("input_file_name() as file").collect()}
    assert len(opened) == 1
