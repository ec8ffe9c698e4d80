"""Conversation repair and shared beginnings against brute force on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from mailyard.llm import prefixes, repair
from mailyard.operators import order

TURNS = "conv_id long, turn int, role string, text string, place string, span int"


def made_up_turns() -> list[tuple]:
    """Made-up turns with every fault: unknown roles, nulls, blanks, repeats, gaps and equal turn numbers."""
    pick = random.Random(5)
    rows = []
    for conversation in range(80):
        for turn in range(pick.randint(1, 12)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = pick.choice(["Fine.", "Why?", "cut off", "Yes! \n", " \t", "", None, f"Number {turn}."])
            rows.append((conversation, pick.choice([turn, turn, turn + 2, None]), role, text, "x", 1))
    return rows + [(None, 1, "user", "No conversation.", "x", 1)]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    found: dict[int, list[tuple]] = {}
    for conversation, turn, role, text, *_ in rows:
        if conversation is not None:
            found.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(turns) for c, turns in found.items()}


def cheapest_repair(turns: list[tuple]) -> tuple[list[int], int, str, list[str]]:
    """Counts of faults, cost, edits and lines of one conversation, by shortest paths over (turn, last role)."""
    seen, faults = set(), []
    for _, _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        faults.append(1 if not words else 2 if (role, text) in seen else 3 if words[-1] not in ".!?" else 0)
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, lines = heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return [faults.count(f) for f in (1, 2, 3)], cost, edits, list(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in follows[last]:
            if role != "s":
                heappush(heap, (cost + 2, edits + "I", at, role, (*lines, names[role] + ":")))
            if at < len(turns) and faults[at] in (0, 3):
                own, text, cut = turns[at][2], turns[at][3], faults[at] == 3
                if own[:1] == role:
                    heappush(heap, (cost + cut, edits + "K", at + 1, role, (*lines, f"{own}:{text}")))
                elif role != "s":
                    heappush(heap, (cost + 2 + cut, edits + "R", at + 1, role, (*lines, f"{names[role]}:{text}")))
        if at < len(turns):
            heappush(heap, (cost + 3, edits + "D", at + 1, last, lines))
    raise AssertionError


@pytest.mark.parametrize("span_turns", [repair.SPAN_TURNS, 2])
def test_repair_is_the_cheapest(spark, monkeypatch, span_turns):
    monkeypatch.setattr(repair, "SPAN_TURNS", span_turns)
    monkeypatch.setattr(repair, "SPANS_AT_ONCE", 2)
    rows = made_up_turns()
    report, repaired = repair.repair_conversations(spark.createDataFrame(rows, TURNS))
    lines: dict[int, list[str]] = {}
    for row in repaired.orderBy("conv_id", "position").collect():
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    found = {row.conv_id: row for row in report.collect()}
    expected = in_order(rows)
    assert found.keys() == expected.keys()
    for conversation, turns in expected.items():
        row = found[conversation]
        counts, cost, edits, kept = cheapest_repair(turns)
        assert ([row.blank, row.duplicate, row.truncated], row.cost, row.audit) == (counts, cost, edits)
        assert lines.get(conversation, []) == kept
        initials = [turn[2][:1] for turn in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {turn[1] for turn in turns if turn[0]}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_no_conversations(spark):
    report, repaired = repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert report.count() == repaired.count() == 0
    tree, ends = prefixes.prefix_tree(spark.createDataFrame([], "conv_id long, place long, role string, text string"),
                                      spark.createDataFrame([], "conv_id long"))
    assert tree.count() == ends.count() == 0


@pytest.mark.parametrize("small", [False, True])
def test_tree_of_shared_beginnings(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(prefixes, "BLOCK_TURNS", 2)
        monkeypatch.setitem(prefixes.rank_list.__kwdefaults__, "arcs_at_once", 40)
    pick = random.Random(3)
    texts = ["yes", "no", "", "é"]
    conversations = {c: [("user", pick.choice(texts)) for _ in range(pick.randint(0, 6))] for c in range(120)}
    turns = spark.createDataFrame(
        [(c, i, r, t or None, 0) for c, own in conversations.items() for i, (r, t) in enumerate(own)],
        "conv_id long, place long, role string, text string, node int")
    tree, ends = prefixes.prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    members: dict[tuple, list[int]] = {}
    for c, own in conversations.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(c)
    below = lambda top: [k for k in members if k[:len(top)] == top]
    childless = lambda k: not any(len(other) == len(k) + 1 for other in below(k))
    expected = sorted(
        (min(own), len(key), min(members[key[:-1]]) if key else -1, len(own),
         sum(len(k) == len(key) + 1 for k in below(key)), sum(map(childless, below(key))),
         sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below(key) if k)) for key, own in members.items())
    rows = tree.collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens) for r in rows) == expected
    depths = {r.node: r.depth for r in rows}
    assert {r.conv_id: depths[r.node] for r in ends.collect()} == {c: len(own) for c, own in conversations.items()}


def test_places_and_digests_of_a_group_in_many_ranges(spark):
    rows = spark.range(0, 3000, 1, 7).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-5).alias("group"),
                                             F.hash("id").alias("value"), F.lit(1).alias("n"))
    found = order.placed(rows, "group", F.col("value")).collect()
    hot = sorted((r.place, r.value) for r in found if r.group == -5)
    assert [place for place, _ in hot] == list(range(2700)) and [v for _, v in hot] == sorted(v for _, v in hot)
    assert all(r.place == 0 for r in found if r.group != -5)
    digests = {r.group: r.sha256 for r in order.group_digests(rows, "group", "value", "value", ",").collect()}
    assert digests[-5] == hashlib.sha256(",".join(str(v) for _, v in hot).encode()).hexdigest()
    assert len(digests) == 301
