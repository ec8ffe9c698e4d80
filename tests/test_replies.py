"""Conversations from reply headers: made-up chains, loops and early replies, and the given tables."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pytest

from datafolders import data_path
from mailyard import schema
from mailyard.operators import replies
from mailyard.plans import replies as jobs, replies_sql
from mailyard.sources import tables
from oracle import assert_same, spark_rows

NOON = datetime(2001, 5, 14, 12, tzinfo=timezone.utc)


def archive(spark, rows):
    """Made-up messages from (message_id, in_reply_to, reference_ids, sender, minutes after noon)."""
    return spark.createDataFrame(
        [(i, "ann", "inbox", m, reply, refs, sender, [], None, None if at is None else NOON + timedelta(minutes=at), 1)
         for i, (m, reply, refs, sender, at) in enumerate(rows)], schema.THREADED_MESSAGES)


def trees_by_walking(rows) -> dict:
    """Parents as the headers give them, then one walk per message; loops are broken at their smallest ID."""
    known = {}
    for row in sorted((r for r in rows if r.message_id is not None),
                      key=lambda r: (r.sent_at is None, r.sent_at or NOON, r.msg_key)):
        known.setdefault(row.message_id, row)
    parent = {}
    for name, row in known.items():
        cited = re.findall("<[^>]*>", row.in_reply_to or "") + (row.reference_ids or [])[::-1]
        parent[name] = next((c for c in cited if c in known and c != name), None)
    for name in known:
        seen = []
        while name is not None and name not in seen:
            seen.append(name)
            name = parent[name]
        if name is not None:
            parent[min(seen[seen.index(name):], key=str.encode)] = None
    found = {}
    for name in known:
        depth, root = 0, name
        while parent[root] is not None:
            depth, root = depth + 1, parent[root]
        found[name] = (parent[name], root, depth)
    return found


def assert_trees(messages):
    expected = trees_by_walking(messages.collect())
    rows = replies.reply_trees(messages).collect()
    assert {r.message_id: (r.parent_id, r.root_id, r.depth) for r in rows} == expected
    assert len(rows) == len(expected)
    roots = [root for _, root, _ in expected.values()]
    assert all(r.thread_messages == roots.count(r.root_id) for r in rows[:50])


def test_long_chain_loops_and_odd_headers(spark):
    chain = [(f"<c{i}>", f"<c{i - 1}>" if i else None, [], "a@x.test", i) for i in range(150)]
    loop = [(f"<l{i}>", f"re <l{(i + 1) % 5}> of today", None, "b@x.test", i) for i in range(5)]
    tails = [("<t1>", None, ["<gone>", "<l3>", "<gone too>"], "b@x.test", 9), ("<t2>", "<t1>", None, None, 9)]
    odd = [("<self>", "<self>", ["<c0>", "<self>"], None, None), ("<two>", "<gone><c5> <c6>", ["<c9>"], None, 3), (None, "<c1>", [], None, 1),
           ("<pair1>", "<pair2>", None, None, 1), ("<pair2>", "<pair1>", None, None, 1), ("<c3>", None, None, None, None)]
    assert_trees(archive(spark, [*chain, *loop, *tails, *odd]))


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    loop = archive(spark, [(f"<l{i}>", f"<l{(i + 1) % 300}>", None, None, i) for i in range(300)])
    plan = replies.reply_trees(loop)._jdf.queryExecution().optimizedPlan()
    # The last joins multiply the sizes of a few stored tables.
    assert plan.stats().sizeInBytes().bit_length() < 300


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_messages(spark, folder):
    assert_trees(tables.load(spark, data_path(folder), "threaded_messages"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_matches_sql(spark, folder):
    assert_same(jobs.reply_latency(spark, data_path(folder)), data_path(folder), replies_sql.REPLY_LATENCY)


def test_replies_sent_before_their_message_do_not_count(spark):
    messages = archive(spark, [
        ("<q1>", None, None, "ann@x.test", 10), ("<early>", "<q1>", None, "bob@x.test", 5), ("<late>", None, ["<q1>"], "bob@x.test", 14),
        ("<q2>", None, None, "ann@x.test", 10), ("<same>", "<q2>", None, "ann@x.test", 10), ("<q3>", None, None, "ann@x.test", 0)])
    assert dict(spark_rows(replies.reply_latency(messages))) == {
        ("ann@x.test", 4, 2, 120.0, 120.0): 1, ("bob@x.test", 2, 0, None, None): 1}


def test_no_messages(spark):
    nothing = archive(spark, [])
    assert replies.reply_trees(nothing).count() == replies.reply_latency(nothing).count() == 0
