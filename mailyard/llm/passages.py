"""Removal of repeated passages: every word inside a window of words that occurs twice.

Windows of 35 words are counted exactly without moving each one. The smallest
four-word hash in a window is its minimiser and names its bucket. Neighbouring windows
mostly share one occurrence of it, so a whole run of them travels as one packed string. Sorting a bucket brings its strings together, and its windows are counted there.

Two rules keep the traffic small and the buckets even. A minimiser that occurs once in
all texts can't belong to a repeated window, so its string stays where it is. Windows of
a very frequent minimiser go to a bucket of their own text instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.tables import named_rows, read_table, row_key, spare_name
from mailyard.llm.words import SPACED, Words, batches, mix, split_words
from mailyard.operators.marks import mark_table, marked
from mailyard.session import materialize, stored

WINDOW_WORDS = 35
GRAM_WORDS = 4
# Grams in a window, a power of two. A run has no more windows than that, so one long
# stands for any set of them.
SPREAD = WINDOW_WORDS - GRAM_WORDS + 1
# A minimiser is frequent from this many runs on, and from this share of all runs on.
FREQUENT_RUNS = 1000
FREQUENT_SHARE = 1e-6


class Runs:
    """The runs of windows of several texts: first window, number of windows and minimiser."""

    def __init__(self, texts: list[bytes | None]) -> None:
        # With single spaces, a run's string is a slice of its text.
        self.words: Words = split_words([b" ".join((text or b"").split()) for text in texts], SPACED)
        count = len(self.words.hashes)
        left = np.repeat(self.words.offsets[1:], np.diff(self.words.offsets)) - np.arange(count)
        grams = self.words.grams(GRAM_WORDS)[0]
        least, step = np.arange(count), 1  # where the first smallest gram of each window is
        while step < SPREAD:
            near, far = least[:max(count - step, 0)], least[step:]
            least[:len(near)] = np.where(grams[near] <= grams[far], near, far)
            step *= 2
        windows = np.flatnonzero(left >= WINDOW_WORDS)
        begun = np.flatnonzero(np.diff(least[windows], prepend=-1))
        self.first = windows[begun]
        self.size = np.diff(np.append(begun, len(windows)))
        # Smallest hashes lie close together; mixing spreads them over all values again.
        self.minimiser = mix(grams[least[self.first]])
        self.owner = np.searchsorted(self.words.offsets, self.first, side="right") - 1

    def string(self, first: int, windows: int) -> bytes:
        """The words of ``windows`` neighbouring windows, from word ``first`` on."""
        last = first + windows + WINDOW_WORDS - 2
        return self.words.data[self.words.starts[first]:self.words.ends[last]]

    def keyed(self, frequent: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
        """(run, bucket, first window, string) of the ``chosen`` runs, frequent ones window by window."""
        hot = np.isin(self.minimiser[chosen], frequent)
        rows = zip(chosen.tolist(), self.minimiser[chosen].view(np.int64).tolist(),
                   self.first[chosen].tolist(), self.size[chosen].tolist(), hot.tolist())
        for run, bucket, first, size, is_hot in rows:
            if not is_hot:
                yield run, bucket, first, self.string(first, size)
                continue
            for window in range(first, first + size):
                text = self.string(window, 1)
                yield run, int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True), \
                    window, text


def _digest(string: bytes) -> bytes:
    return hashlib.blake2b(string, digest_size=16).digest()


def _minimiser_counts(texts: DataFrame) -> DataFrame:
    """(minimiser, n): runs of windows per minimiser in all texts."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in batches(source):
            values, counts = np.unique(Runs(block).minimiser, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["minimiser", "n"])

    return texts.select("text").mapInArrow(count, "minimiser long, n long") \
        .groupBy("minimiser").agg(F.sum("n").alias("n"))


def _repeated_windows(texts: DataFrame, repeated: Broadcast, frequent: Broadcast) -> DataFrame:
    """(digest, windows): strings with repeated windows, and which of their windows those are."""

    def pack(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in batches(source):
            runs = Runs(block)
            rows: dict[tuple[int, bytes], int] = {}
            for _, bucket, _, string in runs.keyed(frequent.value, np.flatnonzero(marked(repeated.value, runs.minimiser))):
                rows[bucket, string] = rows.get((bucket, string), 0) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.binary()),
                 pa.array(list(rows.values()), pa.int64())], ["bucket", "string", "n"])

    def rows_in_order(source: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, int]]:
        for batch in source:
            yield from zip(*(batch.column(i).to_pylist() for i in range(3)))

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, masks = [], []
        for _, bucket in groupby(rows_in_order(source), key=lambda row: row[0]):
            strings: dict[bytes, int] = {}
            for _, string, n in bucket:
                strings[string] = strings.get(string, 0) + n
            if len(strings) == 1 and max(strings.values()) == 1 and len(next(iter(strings)).split()) == WINDOW_WORDS:
                continue
            windows: dict[bytes, int] = {}
            cut = {}
            for string, n in strings.items():
                ends = [-1, *(i for i, byte in enumerate(string) if byte == 32), len(string)]
                cut[string] = [string[ends[i] + 1:ends[i + WINDOW_WORDS]] for i in range(len(ends) - WINDOW_WORDS)]
                for window in cut[string]:
                    windows[window] = windows.get(window, 0) + n
            for string, own in cut.items():
                mask = sum(1 << i for i, window in enumerate(own) if windows[window] > 1)
                if mask:
                    digests.append(_digest(string))
                    masks.append(mask)
            if len(digests) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array(masks, pa.int64())], ["digest", "windows"])
                digests, masks = [], []
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(masks, pa.int64())], ["digest", "windows"])

    packed = texts.select("text").mapInArrow(pack, "bucket long, string binary, n long")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, "digest binary, windows long")


def _places(texts: DataFrame, repeated: Broadcast, frequent: Broadcast, wanted: Broadcast) -> DataFrame:
    """(doc_id, text_key, first, digest, mark) of the strings that may hold repeated windows."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def place(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, block in batches(source):
            runs = Runs(block)
            owners, firsts, digests = [], [], []
            for run, _, first, string in runs.keyed(frequent.value, np.flatnonzero(marked(repeated.value, runs.minimiser))):
                owners.append(runs.owner[run])
                firsts.append(first)
                digests.append(_digest(string))
            owner = np.array(owners, np.int64)
            heads = np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)
            kept = np.flatnonzero(marked(wanted.value, heads))
            rows = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays(
                [others["doc_id"].take(rows), others["text_key"].take(rows),
                 pa.array(np.array(firsts, np.int64)[kept] - runs.words.offsets[owner[kept]]),
                 pa.array([digests[i] for i in kept], pa.binary())], ["doc_id", "text_key", "first", "digest"])

    return texts.mapInArrow(place, f"doc_id {kind}, text_key long, first long, digest binary")


def _cut_text(text: bytes, firsts: list[int], masks: list[int]) -> tuple[int, int, bytes, bytes]:
    """(words, removed words, kept words with single spaces, text without the removed words)."""
    words = split_words([text], SPACED)
    count = len(words.hashes)
    change = np.zeros(count + 1, np.int64)
    for first, mask in zip(firsts, masks):
        while mask:
            low = mask & -mask
            start = first + low.bit_length() - 1
            change[start] += 1
            change[start + WINDOW_WORDS] -= 1
            mask ^= low
    gone = np.cumsum(change)[:count] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], ~gone, [False])).astype(np.int8)))
    kept = [text[words.starts[a]:words.ends[b - 1]] for a, b in zip(edges[::2], edges[1::2])]
    if len(kept) == 1 and not gone.any():
        return count, 0, b" ".join(text.split()), text
    return count, int(gone.sum()), b" ".join(b" ".join(kept).split()), b"\n".join(kept)


def _repeats(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, cuts) of the texts (doc_id, text_key, text) that hold repeated windows.

    ``cuts`` lists the first word and the repeated windows of each string.
    """
    spark = texts.sparkSession
    counts = materialize(_minimiser_counts(texts).where("n > 1"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 1 / FREQUENT_SHARE minimisers can pass, 8 MB.
    often = counts.where(F.col("n") > max(FREQUENT_RUNS, total * FREQUENT_SHARE)).select("minimiser").toArrow()
    frequent = spark.sparkContext.broadcast(np.sort(often.column(0).to_numpy().view(np.uint64)))
    repeated = mark_table(counts, "minimiser", 27)
    found = materialize(_repeated_windows(texts, repeated, frequent))
    heads = found.select(F.conv(F.substring(F.hex("digest"), 1, 16), 16, -10).cast("long").alias("head"))
    places = _places(texts, repeated, frequent, mark_table(heads, "head", 27)).join(found, "digest")
    # Equal rows have equal places; one set of them serves all.
    return places.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "windows")).alias("cuts"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_words, n_removed, kept_sha256, text): every whole text without repeats.

    A word goes when a window of 35 words around it occurs a second time anywhere, in the
    same text too; all copies go, judged on the texts as given. ``text`` keeps the white
    space between kept words and has a line end where words were cut out; ``kept_sha256``
    is the digest of the kept words with single spaces. Null texts stay null and have no
    words. There is one output row per input row; rows that repeat both id and text count
    as copies of each other. ``text_key`` is ``xxhash64`` of the text. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    cuts = _repeats(texts).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    joined = texts.join(cuts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, block in batches(source):
            rows = [_cut_text(text or b"", firsts or [], masks or []) for text, firsts, masks in
                    zip(block, others["firsts"].to_pylist(), others["masks"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [others["doc_id"], others["text_key"], pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([hashlib.sha256(r[2]).hexdigest() for r in rows], pa.string()),
                 pa.array([None if text is None else r[3].decode() for text, r in zip(block, rows)], pa.string())],
                ["doc_id", "text_key", "n_words", "n_removed", "kept_sha256", "text"])

    return joined.select("doc_id", "text_key", F.col("cuts.first").alias("firsts"), F.col("cuts.windows").alias("masks"),
                         "text") \
        .mapInArrow(cut, f"doc_id {kind}, text_key long, n_words long, n_removed long, kept_sha256 string, text string")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars``, if there, counted anew.

    Every row stays, with all its columns; a text of nothing but repeats becomes empty. Only
    texts that may lose words are moved.
    """
    row = spare_name(docs)
    texts = docs.select(row_key().alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    cuts = stored(_repeats(texts).select(F.col("doc_id").alias(row), F.col("cuts.first").alias("firsts"),
                                         F.col("cuts.windows").alias("masks")), "cuts")
    named, rest = named_rows(docs, cuts, row)
    shorten = F.udf(lambda text, firsts, masks: _cut_text(bytes(text), firsts, masks)[3].decode(), "string", useArrow=True)
    changed = named.select(F.struct(*docs.columns).alias("doc"), row).join(cuts, row, "left").select(
        "doc", shorten(F.coalesce(F.col("doc.text"), F.lit("")).cast("binary"), F.coalesce("firsts", F.array().cast("array<long>")),
                       F.coalesce("masks", F.array().cast("array<long>"))).alias("kept"), F.col("firsts").isNotNull().alias("cut"))
    value = {name: F.col(f"doc.`{name}`") for name in docs.columns}
    value["text"] = F.when(F.col("cut"), F.col("kept")).otherwise(F.col("doc.text"))
    if "n_chars" in value:
        value["n_chars"] = F.when(F.col("cut"), F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(value["n_chars"])
    return rest.unionByName(changed.select(*(column.alias(name) for name, column in value.items())))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from every document as parts of repeated passages."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")
