"""One archive from three sources, and core numbers against peeling. All mail is made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from datafolders import data_path
from mailyard.operators import correspondents, copies, transforms
from mailyard.plans import graph, imports
from mailyard.sources import tables


def plain_key(raw: bytes) -> str:
    return hashlib.sha256(bytes(raw).replace(b"\r\n", b"\n").rstrip(b"\n")).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_copy_is_counted_once(spark, folder, scratch):
    base = data_path(folder)
    imports.merge_sources(spark, base, scratch)
    expected: dict[str, Counter] = {}
    sources = {"tree": transforms.mails_from_files(imports.files(spark, base)),
               "table": tables.load(spark, base, "mail_rows").where("octet_length(raw) > 0"), "mbox": imports.import_mbox(spark, base)}
    for source, rows in sources.items():
        for row in rows.select("raw").collect():
            expected.setdefault(plain_key(row.raw), Counter())[source] += 1
    rows = spark.read.parquet(f"{scratch}/archive").collect()
    assert len(rows) == len(expected)
    for row in rows:
        own = expected[row.message_key]
        assert (row.tree_copies, row.table_copies, row.mbox_copies) == (own["tree"], own["table"], own["mbox"])
        assert plain_key(row.raw) == row.message_key
    index = spark.read.parquet(f"{scratch}/index")
    assert index.columns == ["message_key", "source", "location", "person", "folder"]
    assert index.count() == sum(sum(own.values()) for own in expected.values())


def test_line_ends_make_no_difference(spark):
    raws = [b"a\r\nb\r\n\r\n", b"a\nb", b"a\r\n\nb", b"a\rb", b"\r\n", b"\n\n", b"a\xff\r\n"]
    rows = spark.createDataFrame([(bytearray(raw),) for raw in raws], "raw binary").select("raw", copies.message_key(F.col("raw")).alias("key"))
    assert all(row.key == plain_key(row.raw) for row in rows.collect())


def test_only_repeated_paths_move_their_bytes(spark):
    files = imports.files(spark, data_path("odd"))
    plan = transforms.current_files(files)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(path") == 1 and "Union" in plan
    listed = files.groupBy("path").count()
    assert transforms.current_files(files).count() == listed.count()


def cores_by_peeling(links: set[tuple[str, str]], nodes: set[str]) -> dict[str, tuple[int, int]]:
    around = {node: set() for node in nodes}
    for a, b in links:
        if a != b:
            around[a].add(b)
            around[b].add(a)
    degrees, found, level = {n: len(a) for n, a in around.items()}, {}, 0
    while around:
        node = min(around, key=lambda n: len(around[n]))
        level = max(level, len(around[node]))
        found[node] = (degrees[node], level)
        for other in around.pop(node):
            around[other].discard(node)
    return found


def bare(sender: str) -> str:
    return sender[sender.index("<") + 1:sender.rindex(">")] if "<" in sender and ">" in sender else sender


def test_cores_match_peeling(spark):
    pick = random.Random(4)
    rows = [(f"P <p{min(pick.randrange(40), pick.randrange(40))}>", [f"p{pick.randrange(40)}" for _ in range(pick.randrange(4))])
            for _ in range(150)] + [(f"chain{i}", [f"chain{i + 1}"]) for i in range(12)] + [("alone", None), ("self", ["self"]), (None, ["p1", "only received", None])]
    messages = spark.createDataFrame(rows, "sender string, recipients array<string>")
    for found, given in ((correspondents.correspondent_cores(messages), rows),
                         (graph.correspondent_cores(spark, data_path("odd")),
                          tables.load(spark, data_path("odd"), "parsed_messages").select("sender", "recipients").collect())):
        links = {(bare(s), r) for s, own in given if s is not None for r in own or [] if r is not None}
        nodes = {bare(s) for s, _ in given if s is not None} | {r for _, own in given for r in own or [] if r is not None}
        assert {row.address: (row.correspondents, row.core) for row in found.collect()} == cores_by_peeling(links, nodes)
