"""Lost mail, spreading news and addresses of one owner, against plain walks over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from datafolders import data_path
from mailyard import schema
from mailyard.operators import correspondents, replies
from mailyard.plans import graph as graph_jobs, replies as reply_jobs
from mailyard.sources import tables
from oracle import spark_rows

NOON = datetime(2001, 5, 14, 12, tzinfo=timezone.utc)
EDGES = "".join(map(chr, range(33)))


def address(text: str) -> str:
    inner = re.search("(?s)<(.*)>", text)
    return (inner[1] if inner else text).strip(EDGES).lower()


def mail(spark, rows):
    """Made-up messages from (sender, recipients, minutes after noon)."""
    return spark.createDataFrame([(s, to, None if at is None else NOON + timedelta(minutes=at)) for s, to, at in rows],
                                 "sender string, recipients array<string>, sent_at timestamp")


def missing_by_walking(rows) -> dict:
    times = defaultdict(list)
    for r in rows:
        if r.message_id is not None:
            times[r.message_id] += [r.sent_at] if r.sent_at else []
    found = {}
    for r in rows:
        direct, listed = re.findall("<[^>]*>", r.in_reply_to or ""), r.reference_ids or []
        for name in {*direct, *listed} - {None, *times}:
            one = found.setdefault(name, [0, [], [], set()])
            one[0] += 1
            one[2] += [r.sent_at] if r.sent_at else []
            if name in listed:
                one[1] += [min(times[before]) for before in listed[:listed.index(name)] if times.get(before)]
            if name in direct or listed and listed[-1] == name:
                one[3] |= {address(t) for t in [r.sender, *(r.recipients or [])] if t is not None} - {""}
    return {name: (n, max(after, default=None), min(before, default=None), sorted(people, key=str.encode))
            for name, (n, after, before, people) in found.items()}


def assert_missing(messages):
    rows = replies.missing_messages(messages).collect()
    assert {r.missing_id: tuple(r)[1:] for r in rows} == missing_by_walking(messages.collect())
    assert len({r.missing_id for r in rows}) == len(rows)
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_messages_in_given_mail(spark, folder):
    assert_missing(tables.load(spark, data_path(folder), "threaded_messages"))
    assert reply_jobs.missing_messages(spark, data_path(folder)).columns == [
        "missing_id", "mentions", "sent_after", "sent_before", "people"]


def test_missing_messages_lie_between_their_neighbours(spark):
    made_up = [("<a>", None, None, "Ann <ANN@x.test>", ["bob@x.test"], 0), ("<b>", None, [], "bob@x.test", None, 5),
               ("<c>", "see <gone> and <gone>", ["<a>", "<gone>", "<b>", "<gone>", None], "c@x.test", ["Ann <ann@x.test>", None], 9),
               ("<d>", None, ["<lost>", "<a>", "<b>", "<gone>"], None, [], 7), (None, "<c>", ["<early>"], "", None, None)]
    messages = spark.createDataFrame(
        [(i, "ann", "inbox", m, reply, refs, sender, to, None, None if at is None else NOON + timedelta(minutes=at), 1)
         for i, (m, reply, refs, sender, to, at) in enumerate(made_up)], schema.THREADED_MESSAGES)
    rows = {r.missing_id: r for r in assert_missing(messages)}
    assert rows["<gone>"].sent_after.minute == 5 and rows["<gone>"].mentions == 2
    assert rows["<lost>"].sent_after is None and rows["<lost>"].people == []
    assert replies.missing_messages(messages.limit(0)).count() == 0


def spread_by_time(rows, since) -> dict:
    """Messages in order of time; those sent at one time can't pass on each other's news."""
    rows = [r for r in rows if r.sender is not None and r.sent_at and r.sent_at.replace(tzinfo=None) >= since]
    sent = Counter(address(r.sender) for r in rows)
    start = min((a for a in sent if a), key=lambda a: (-sent[a], a.encode()), default=None)
    reached, by_time = {}, defaultdict(list)
    for r in rows:
        by_time[r.sent_at].append(r)
    for at in sorted(by_time):
        new = defaultdict(list)
        for r in by_time[at]:
            source = address(r.sender)
            if source == start or source in reached:
                for to in {address(t) for t in r.recipients or [] if t is not None} - {start, "", *reached}:
                    new[to].append(source)
        reached |= {to: (at, min(sources, key=str.encode)) for to, sources in new.items()}
    return reached


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_news_in_given_mail(spark, folder):
    rows = tables.load(spark, data_path(folder), "parsed_messages").collect()
    # Collected times are in the machine's own zone.
    since = correspondents.NEWS_SINCE.astimezone().replace(tzinfo=None)
    found = graph_jobs.news_spread(spark, data_path(folder)).collect()
    assert {r.address: (r.reached_at, r.told_by) for r in found} == spread_by_time(rows, since)


def test_news_needs_later_mail(spark):
    chain = [(f"p{i}@x.test", [f"P <P{i + 1}@x.test>"], i) for i in range(12)]
    rows = [*chain, ("p0@x.test", ["p5@x.test", "late@x.test"], 30), ("late@x.test", ["never@x.test"], 30), ("zed@x.test", ["p1@x.test"], 0),
            ("p1@x.test", ["tie@x.test"], 40), ("p0@x.test", ["tie@x.test", "p0@x.test", None], 40), (None, ["never@x.test"], 50)]
    found = {r.address: r.told_by for r in correspondents.news_spread(mail(spark, rows)).collect()}
    assert found == {f"p{i + 1}@x.test": f"p{i}@x.test" for i in range(12)} | {"late@x.test": "p0@x.test", "tie@x.test": "p0@x.test"}
    assert correspondents.news_spread(mail(spark, [])).count() == 0


def owners_by_comparing(messages, min_shared, min_similarity) -> Counter:
    contacts = defaultdict(set)
    for r in messages.where("sender is not null").collect():
        for a, b in ((address(r.sender), address(t)) for t in r.recipients or [] if t is not None):
            if a != b and a and b:
                contacts[a].add(b)
                contacts[b].add(a)
    names = {r.address: r.name for r in correspondents.address_book(messages).collect()}
    order = sorted(contacts, key=str.encode)
    found = Counter()
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            shared, either = len(contacts[a] & contacts[b]), len(contacts[a] | contacts[b])
            if shared >= min_shared and shared / either >= min_similarity:
                found[a, b, shared, round(shared / either, 9), names[a] is not None and names[a] == names[b]] += 1
    return found


@pytest.mark.parametrize("folder, limits", [("sf0.01", (5, 0.5)), ("sf0.01", (2, 0.2)), ("odd", (1, 0.3))])
def test_owners_in_given_mail(spark, folder, limits):
    messages = tables.load(spark, data_path(folder), "parsed_messages")
    expected = owners_by_comparing(messages, *limits)
    assert spark_rows(correspondents.same_owner_addresses(messages, *limits)) == expected


def test_contacts_are_counted_in_blocks_and_slices(spark, monkeypatch):
    monkeypatch.setattr(correspondents, "BLOCK_CONTACTS", 500)
    monkeypatch.setattr(correspondents, "SLICE_CONTACTS", 20)
    messages = tables.load(spark, data_path("sf0.01"), "parsed_messages")
    assert spark_rows(correspondents.same_owner_addresses(messages, 2, 0.2)) == owners_by_comparing(messages, 2, 0.2)


def test_two_addresses_of_one_person(spark):
    others = [f"o{i}@x.test" for i in range(6)]
    messages = mail(spark, [("Ann Lee <ann@work.test>", others, 1), ("Ann Lee <ann@home.test>", [*others[1:], "ann@work.test"], 2),
                            ("Bob <bob@x.test>", others[:4], 3), *((o, ["list@x.test"], 4) for o in others)])
    rows = spark_rows(correspondents.same_owner_addresses(messages))
    assert rows == owners_by_comparing(messages, 5, 0.5)
    assert ("ann@home.test", "ann@work.test", 5, 0.625, True) in rows
