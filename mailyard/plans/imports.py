"""Importing mail: directory listings and mbox archives into the stored mail table.

A listing has the shape ``(path, modified_at, length, raw)``: a path may be listed
more than once, and its current version is the row with the greatest ``modified_at``
(then greater length, then bytewise greater raw). The mail table keeps one row per
path whose current version is non-empty, labelled with person and folder from the
end of its path, raw bytes untouched.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.operators import copies, transforms
from mailyard.session import materialize, scratch_path, table_exists
from mailyard.sinks import write_charts, write_counts, write_table
from mailyard.sources import tables
from mailyard.sources.mbox import MBOX_CHUNK_BYTES, mbox_mail_rows, read_mbox, split_mbox

MAIL_TABLE_COLUMNS = ["id", "path", "person", "folder", "raw"]


def files(spark: SparkSession, base: str) -> DataFrame:
    return tables.load(spark, base, "mail_files")


def label_mailboxes(spark: SparkSession, base: str) -> DataFrame:
    return transforms.label_mailboxes(files(spark, base))


def drop_empty(spark: SparkSession, base: str) -> DataFrame:
    return transforms.drop_empty(files(spark, base)).select("path", "modified_at", "length", "raw")


def summarize_import(listing: DataFrame) -> DataFrame:
    """(total, imported, failed): distinct paths, those whose current version is
    non-empty, and those whose current version is empty.

    A current version differs from other candidates of its path only in bytes when
    ``modified_at`` and ``length`` tie, which cannot change whether it is empty, so
    this needs no raw bytes: one aggregation by path with partial aggregation.
    """
    latest = (listing.groupBy("path")
              .agg(F.max(F.struct("modified_at", "length")).alias("_current")))
    empty = F.coalesce(F.col("_current.length"), F.lit(0)) <= 0
    return latest.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(~empty).cast("long").alias("imported"),
        F.count_if(empty).cast("long").alias("failed"))


def import_summary(spark: SparkSession, base: str) -> DataFrame:
    return summarize_import(files(spark, base).select("path", "modified_at", "length"))


def import_listing(listing: DataFrame, target: str) -> DataFrame:
    """Replace the mail table at ``target`` with the listing's mail; returns the summary.

    Old rows are dropped. The summary counts come from the same listing.
    """
    mails = transforms.mails_from_files(listing).select(*MAIL_TABLE_COLUMNS)
    tables.write_mail_table(mails, target)
    return summarize_import(listing.select("path", "modified_at", "length"))


def import_maildir(spark: SparkSession, base: str) -> DataFrame:
    """Import the folder's listing into a fresh mail table and read the table back.

    The import_summary counters (total, imported, failed) are written beside it as the
    one-row table ``import_summary``.
    """
    root = scratch_path(spark, "import")
    summary = import_listing(files(spark, base), f"{root}/mail_table")
    write_table(summary, f"{root}/import_summary")
    return spark.read.parquet(f"{root}/mail_table").select(*MAIL_TABLE_COLUMNS)


def upsert_listing(mail_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Merge a directory listing into a stored mail table.

    Rows whose path is NULL or not listed stay unchanged (repeats included). Every
    listed path gets one row for its current, non-empty version (or none when that is
    empty). Its id is the smallest existing id with that path and equal bytes, else a
    new id derived from the path, so merging the same listing again changes nothing.
    Bytes are compared by SHA-256, so the stored table's raw bytes are never shuffled.
    """
    listed = listing.select("path").distinct()
    untouched = mail_rows.join(listed, "path", "left_anti").select(
        "id", "person", "folder", "path", "raw")
    existing_ids = (mail_rows.where(F.col("path").isNotNull() & F.col("raw").isNotNull())
                    .select("path", F.sha2("raw", 256).alias("_digest"), "id")
                    .groupBy("path", "_digest").agg(F.min("id").alias("_kept_id")))
    current = transforms.mails_from_files(listing).withColumn("_digest", F.sha2("raw", 256))
    refreshed = (current.join(existing_ids, ["path", "_digest"], "left")
                 .select(F.coalesce("_kept_id", "id").alias("id"), "person", "folder", "path", "raw"))
    return untouched.unionByName(refreshed)


def upsert_mail_table(spark: SparkSession, base: str) -> DataFrame:
    """Copy the folder's stored mail table to a fresh table, merge the folder's listing into
    that table in place and read it back."""
    target = scratch_path(spark, "mail_table")
    stored = tables.load(spark, base, "mail_rows").select("id", "person", "folder", "path", "raw")
    tables.write_mail_table(stored, target)
    upsert_into(spark, spark.read.parquet(target), files(spark, base), target)
    return spark.read.parquet(target)


def upsert_into(spark: SparkSession, mail_rows: DataFrame, listing: DataFrame, target: str) -> None:
    """Write the merge of ``listing`` into ``mail_rows`` to ``target``.

    When ``mail_rows`` was read from ``target`` itself, the merge is first written to
    the checkpoint folder (cutting its lineage to the old files) and then replaces the
    table, so the old table is never overwritten while it is being read.
    """
    merged = upsert_listing(mail_rows, listing).checkpoint(eager=True)
    tables.write_mail_table(merged, target)


def resume_import(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Run a resumable import of the folder's listing to completion and read the table back.

    A call that names the ``target`` of a stopped import skips the steps it finished.
    Without a name, the import goes to a fresh table below the checkpoint folder.
    """
    target = target or scratch_path(spark, "mail_table")
    import_resumable(spark, files(spark, base), target)
    return spark.read.parquet(target).select(*MAIL_TABLE_COLUMNS)


def _steps_done(spark: SparkSession, progress: str) -> set[str]:
    if not table_exists(spark, progress):
        return set()
    steps = spark.read.schema("step string").parquet(progress).distinct().collect()
    return {r["step"] for r in steps}


def _record_step(spark: SparkSession, progress: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").write.mode("append").parquet(progress)


# Listed bytes per bucket of the resumable import when the bucket count is derived.
BUCKET_BYTES = 1024 * 1024 * 1024


def _bucket_count(spark: SparkSession, listing: DataFrame, done: set[str], progress: str,
                  buckets: int | None) -> int:
    """The import's bucket count: the recorded one on a restart, else the given one, else
    one bucket per :data:`BUCKET_BYTES` of listed bytes (at least 64); recorded before use."""
    recorded = [int(step.split("=", 1)[1]) for step in done if step.startswith("buckets=")]
    if recorded:
        if buckets is not None and buckets != recorded[0]:
            raise ValueError(f"this import was started with {recorded[0]} buckets, not {buckets}")
        return recorded[0]
    if buckets is None:
        total = listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
        buckets = max(64, math.ceil(total / BUCKET_BYTES))
    _record_step(spark, progress, f"buckets={buckets}")
    return buckets


def import_resumable(spark: SparkSession, listing: DataFrame, target: str,
                     buckets: int | None = None, chunks: int = 8,
                     max_chunks: int | None = None) -> int:
    """Import a listing so that a stop at any point can be resumed; returns steps completed.

    Step ``staged``: the listing is shuffled once by path into ``buckets`` hash
    partitions (by default one per GiB of listed bytes, recorded in the progress log so
    a restart keeps the same layout) and written to ``<target>/_staged``, one file per
    bucket. Steps ``chunk-<c>``: the buckets ``b`` with ``b % chunks == c`` are read back
    alone (partition pruning), shuffled once by bucket, reduced to current, non-empty,
    labelled versions within each bucket (no second shuffle) and written with dynamic
    partition overwrite, each bucket by one task; a group cut off half-way is rewritten
    whole and never doubles rows. Each finished step is appended to
    ``<target>/_progress``; a restart skips finished steps, and a rerun after completion
    changes nothing. Ids hash the path, so rows written before a stop keep their ids.
    ``max_chunks`` stops after that many groups (to simulate an interruption).
    """
    root = target.rstrip("/")
    progress, staged = f"{root}/_progress", f"{root}/_staged"
    done = _steps_done(spark, progress)
    buckets = _bucket_count(spark, listing.select("length"), done, progress, buckets)
    bucket = F.pmod(F.hash("path"), F.lit(buckets))
    completed = 0
    if "staged" not in done:
        # repartition(n, path) places a path in partition pmod(hash(path), n), so every
        # task writes exactly one bucket folder.
        (listing.select("path", "modified_at", "length", "raw")
         .repartition(buckets, "path").withColumn("bucket", bucket)
         .write.mode("overwrite").partitionBy("bucket").parquet(staged))
        _record_step(spark, progress, "staged")
        completed += 1
    published = 0
    for chunk in range(chunks):
        step = f"chunk-{chunk}"
        if step in done:
            continue
        if max_chunks is not None and published >= max_chunks:
            break
        members = len(range(chunk, buckets, chunks))
        if members:
            part = (spark.read.parquet(staged).where(F.pmod(F.col("bucket"), F.lit(chunks)) == chunk)
                    .repartition(members, "bucket"))
            person, folder = transforms.path_labels(F.col("path"))
            mails = (transforms.current_versions(part, "bucket").where(F.octet_length("raw") > 0)
                     .select(F.sha2("path", 256).alias("id"), "path", person.alias("person"),
                             folder.alias("folder"), "raw", "bucket"))
            (mails.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(root))
        _record_step(spark, progress, step)
        published += 1
        completed += 1
    return completed


def mbox_files(spark: SparkSession, base: str) -> DataFrame:
    return tables.load(spark, base, "mbox_files")


def import_mbox(spark: SparkSession, base: str) -> DataFrame:
    """Split the folder's mbox archives into messages (path, position, person, folder, raw),
    write them as mail table rows to a fresh table and return the messages.

    The split runs once: its rows are stored, then written as mail rows.
    """
    messages = materialize(split_mbox(mbox_files(spark, base)))
    tables.write_mail_table(mbox_mail_rows(messages), scratch_path(spark, "mail_table"))
    return messages


def import_mbox_table(spark: SparkSession, mbox: DataFrame, target: str) -> None:
    """Write split mbox messages as mail table rows (id, person, folder, path, raw)."""
    tables.write_mail_table(mbox_mail_rows(split_mbox(mbox)), target)


def import_mbox_tree(spark: SparkSession, root: str, target: str,
                     chunk_bytes: int = MBOX_CHUNK_BYTES) -> None:
    """Write every message of the mbox files under ``root`` as mail table rows.

    Files are read from disk in byte ranges (:func:`read_mbox`), so an archive of any
    size is split by many tasks; the rows equal those of :func:`import_mbox_table`.
    """
    tables.write_mail_table(mbox_mail_rows(read_mbox(spark, root, chunk_bytes)), target)


def verify_import(spark: SparkSession, base: str) -> DataFrame:
    """Check the folder's stored mail table against its listing, path by path."""
    return copies.verify_import(files(spark, base), tables.load(spark, base, "mail_rows"))


def merge_sources(spark: SparkSession, base: str, target: str) -> None:
    """Store every message of the folder's listing, mail table and mbox archives once.

    Writes ``<target>/archive``, one row per distinct message, and ``<target>/index``, one row
    per copy with the place it is filed.
    """
    found = copies.all_copies(files(spark, base), tables.load(spark, base, "mail_rows"), split_mbox(mbox_files(spark, base)))
    write_table(found.drop("raw"), f"{target}/index")
    write_table(copies.single_copies(found), f"{target}/archive")


def single_copy_archive(spark: SparkSession, base: str) -> DataFrame:
    """The folder's merged archive, written with its index below the checkpoint folder and read back."""
    target = scratch_path(spark, "single_copies")
    merge_sources(spark, base, target)
    return spark.read.parquet(f"{target}/archive")


def mbox_sent_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per sender straight from mbox archives: split, parse and count in one job."""
    from mailyard.operators.statistics import count_sent
    rows = mbox_mail_rows(split_mbox(mbox_files(spark, base)))
    return count_sent(transforms.parse_messages(rows))


def refresh_from_listing(spark: SparkSession, listing: DataFrame, out: str) -> DataFrame:
    """Rebuild everything below ``out`` from a directory listing in one run.

    Writes the mail table (``mail_table``), parses it once into ``messages``, runs the
    seven statistics jobs over the stored messages (``jobs/<job>``, key/count lines) and
    writes every chart (``charts/<chart>.csv``). Returns (output, rows) per output.
    """
    from mailyard.plans.jobs import JOBS

    root = out.rstrip("/")
    summary = import_listing(listing, f"{root}/mail_table").first()
    parsed = transforms.parse_messages(tables.read_mail_table(spark, f"{root}/mail_table"))
    write_table(parsed, f"{root}/messages")
    messages = spark.read.parquet(f"{root}/messages")
    written = [("mail_table", summary["imported"]), ("messages", messages.count())]
    for job, (statistic, numeric) in JOBS.items():
        write_counts(statistic(messages), f"{root}/jobs/{job}", numeric_keys=numeric)
        written.append((f"jobs/{job}", spark.read.text(f"{root}/jobs/{job}").count()))
    for chart in write_charts(messages, f"{root}/charts"):
        path = f"{root}/charts/{chart}.csv"
        written.append((f"charts/{chart}.csv", spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(written, "output string, rows long")


def refresh_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the mail table, messages, statistics and charts from the folder's listing."""
    return refresh_from_listing(spark, files(spark, base), scratch_path(spark, "refresh"))
