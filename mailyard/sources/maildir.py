"""Reading a mail directory tree (``<root>/<person>/<folder>/.../<file>``) into a listing table.

Spark's file sources silently lose mail in such trees: recursive lookup skips
directories whose names start with ``_`` or ``.`` (``_sent_mail``, ``.Sent``), and a
file name holding ``:`` (Maildir's ``cur/1:2,S``) fails the read. This source lists
and reads with the Arrow filesystem layer inside Spark tasks instead:

1. the tree is listed breadth first, one Spark job per depth: each task lists the
   immediate entries of a share of that depth's directories, so a mailbox holding a
   large share of all folders is listed by many tasks, not one;
2. the file list is spread over tasks by path, sized from the listed bytes, and
   executors read the bytes.

The result has the listing schema ``(path, modified_at, length, raw)``. Read a tree
once and keep the listing as Parquet: small files are slow to read from any store.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.session import checkpoint_root

_ENTRIES = "path string, is_dir boolean, modified_at timestamp, length long"
# Bytes of file content one read task aims at.
READ_TASK_BYTES = 128 * 1024 * 1024


def _filesystem(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _full(uri: str, path: str) -> str:
    return uri.split("://", 1)[0] + "://" + path if "://" in uri else path


# Output batches are cut at this many listed entries or bytes of file content, so a
# Python worker never holds a whole input batch of large files at once.
_LIST_BATCH_ROWS = 100_000
_READ_BATCH_BYTES = 64 * 1024 * 1024


def _list_directories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The immediate entries of every directory in the batch, hidden names included."""
    from pyarrow import fs as pafs
    columns = ["path", "is_dir", "modified_at", "length"]
    rows = []
    for batch in batches:
        for uri in batch["path"]:
            filesystem, path = _filesystem(uri)
            for info in filesystem.get_file_info(pafs.FileSelector(path, recursive=False)):
                if info.type == pafs.FileType.File:
                    rows.append((_full(uri, info.path), False, info.mtime, info.size))
                elif info.type == pafs.FileType.Directory:
                    rows.append((_full(uri, info.path), True, None, None))
                if len(rows) >= _LIST_BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    yield pd.DataFrame(rows, columns=columns)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "modified_at", "length", "raw"]
    for batch in batches:
        start, contents, size = 0, [], 0
        for uri in batch.column("path").to_pylist():
            filesystem, path = _filesystem(uri)
            with filesystem.open_input_stream(path) as stream:
                contents.append(stream.read())
            size += len(contents[-1])
            if size >= _READ_BATCH_BYTES:
                part = batch.slice(start, len(contents))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(contents, type=pa.binary())],
                    names=names)
                start, contents, size = start + len(contents), [], 0
        if contents:
            part = batch.slice(start, len(contents))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), part.column(2), pa.array(contents, type=pa.binary())],
                names=names)


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """``(path, modified_at, length)`` of every file under ``root`` at any depth.

    The driver lists nothing: each depth of the tree is one job whose tasks list a hash
    share of that depth's directories; each depth is checkpointed, so a lost executor
    costs at most a re-listing of one depth. The loop runs once per depth level.
    """
    checkpoint_root(spark)
    tasks = spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([(root.rstrip("/") or "/",)], "path string")
    found = None
    directories = 1
    while directories:
        level = (frontier.repartition(max(1, min(directories, tasks)), "path")
                 .mapInPandas(_list_directories, _ENTRIES).checkpoint(eager=True))
        files = level.where(~F.col("is_dir")).select("path", "modified_at", "length")
        found = files if found is None else found.unionByName(files)
        frontier = level.where(F.col("is_dir")).select("path")
        directories = frontier.count()
    return found


def read_maildir(spark: SparkSession, root: str, read_tasks: int | None = None) -> DataFrame:
    """Every file under ``root`` at any depth, hidden and oddly named ones included.

    Returns ``(path, modified_at, length, raw)``, one row per file, zero-byte files
    included (they are rejected later by the import, which counts them). ``read_tasks``
    sets how many tasks read file contents; by default one per 128 MiB of listed bytes,
    and at least the cluster's parallelism.
    """
    listed = list_tree(spark, root)
    if read_tasks is None:
        total = listed.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
        read_tasks = max(spark.sparkContext.defaultParallelism,
                         math.ceil(total / READ_TASK_BYTES))
    return (listed.repartition(read_tasks, "path")
            .mapInArrow(_read, "path string, modified_at timestamp, length long, raw binary"))


def read_mbox_files(spark: SparkSession, root: str) -> DataFrame:
    """mbox archives under ``root`` as ``(path, modified_at, length, raw)``, one row per file.

    Each file becomes one row, so one mbox file must fit in a task's memory (and under
    2 GiB); split larger archives before loading.
    """
    return read_maildir(spark, root).select(
        "path", "modified_at", "length", F.col("raw"))
