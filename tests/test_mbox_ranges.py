"""Reading mbox files from disk in byte ranges, and splitting stored mbox rows in
segments, both give exactly the rows of splitting each file whole.

All envelopes, addresses and messages are made up for the test.
"""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from mailyard.sources.maildir import read_mbox_files
from mailyard.sources.mbox import read_mbox, split_mbox
from datafolders import data_path

CASES = {
    "plain": b"From a@x.test Mon Jan  1 00:00:00 2001\nFrom: a@x.test\n\nhello\n>From q\n"
             b"From b@x.test Tue Jan  2 00:00:00 2001\nFrom: b@x.test\n\nbye\n",
    "crlf": b"From a@x.test Mon Jan  1 00:00:00 2001\r\nFrom: a@x.test\r\n\r\nhi\r\n\r\n"
            b"From b@x.test Tue Jan  2 00:00:00 2001\r\nSubject: x\r\n\r\nno final newline",
    "preamble": b"junk before\nmore junk\nFrom a@x.test Mon Jan  1 00:00:00 2001\nbody\n",
    "back_to_back": b"From a@x.test Mon Jan  1 00:00:00 2001\nFrom b@x.test Mon Jan  1 00:00:00 2001\n"
                    b"x\nFrom c@x.test Mon Jan  1 00:00:00 2001",
    "envelope_only_crlf": b"From a@x.test\r\nFrom b@x.test\r\n",
    "latin1": b"From a@x.test Mon Jan  1 00:00:00 2001\nSubject: caf\xe9\n\n\xe9\xe8\n",
    "no_envelope": b"From: not an envelope\nbody\n",
    "empty": b"",
    "newlines": b"\n\n\nFrom a@x.test\n\n\n",
}


def random_mbox(seed: int) -> bytes:
    rng = random.Random(seed)
    lines = []
    for _ in range(rng.randint(0, 40)):
        lines.append(rng.choice([b"From a@x.test Mon Jan  1 00:00:00 2001", b"From:", b">From x", b"",
                                 b"From ", b"body text", b"\r", b"From\tx", b"xFrom y"]))
    joiner = rng.choice([b"\n", b"\r\n"])
    return joiner.join(lines) + rng.choice([b"", joiner])


def write_tree(root, files):
    for relative, raw in files.items():
        path = os.path.join(root, relative)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(raw)


def rows(df, root):
    return sorted((os.path.relpath(r["path"], root), r["position"], r["person"], r["folder"], bytes(r["raw"]))
                  for r in df.collect())


def expected(spark, files, root):
    table = spark.createDataFrame([(os.path.join(root, k), v) for k, v in files.items()],
                                  "path string, raw binary")
    return rows(split_mbox(table), root)


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    files = {f"mbox/ann/{name}/{name}.mbox": raw for name, raw in CASES.items()}
    files.update({f"mbox/bob/r{i}/{i}.mbox": random_mbox(i) for i in range(30)})
    root = str(tmp_path_factory.mktemp("mbox"))
    write_tree(root, files)
    return root, expected(spark, files, root)


@pytest.mark.parametrize("chunk_bytes", [1, 2, 3, 5, 7, 16, 64, 1 << 20])
def test_ranges_give_the_rows_of_the_whole_split(spark, tree, chunk_bytes):
    root, want = tree
    assert rows(read_mbox(spark, root, chunk_bytes=chunk_bytes), root) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_archives_read_back_from_disk(spark, tmp_path, folder):
    table = pq.read_table(os.path.join(data_path(folder), "mbox_files.parquet"), columns=["path", "raw"])
    files = dict(zip(table.column("path").to_pylist(), table.column("raw").to_pylist()))
    write_tree(str(tmp_path), files)
    want = expected(spark, files, str(tmp_path))
    assert rows(read_mbox(spark, str(tmp_path), chunk_bytes=4096), str(tmp_path)) == want


def test_import_from_disk_equals_import_of_the_table(spark, tree, tmp_path):
    from mailyard.plans.imports import import_mbox_table, import_mbox_tree
    from mailyard.sources.maildir import read_mbox_files
    root, _ = tree
    import_mbox_tree(spark, root, str(tmp_path / "ranges"), chunk_bytes=9)
    import_mbox_table(spark, read_mbox_files(spark, root), str(tmp_path / "whole"))
    ranges = spark.read.parquet(str(tmp_path / "ranges"))
    whole = spark.read.parquet(str(tmp_path / "whole"))
    assert ranges.count() == whole.count() > 0
    assert ranges.exceptAll(whole).count() == 0 and whole.exceptAll(ranges).count() == 0


@pytest.mark.parametrize("segment_bytes", [1, 2, 3, 5, 8, 64, 500])
def test_segments_give_the_rows_of_the_whole_split(spark, tree, segment_bytes):
    root, want = tree
    table = read_mbox_files(spark, root)
    assert rows(split_mbox(table, segment_bytes=segment_bytes), root) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_archives_split_in_segments(spark, folder):
    table = spark.read.parquet(os.path.join(data_path(folder), "mbox_files.parquet"))
    whole = sorted(tuple(r) for r in split_mbox(table, segment_bytes=1 << 30).collect())
    assert whole and sorted(tuple(r) for r in split_mbox(table, segment_bytes=700).collect()) == whole
