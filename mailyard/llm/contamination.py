"""Benchmark decontamination: which documents contain passages of benchmark items.

Every item is cut into windows of ten consecutive words. A window is a set of three-word
shingles that a document must contain whole, so joining on one shingle per window is
enough to find it, and the rarest one brings the fewest false candidates. Candidates
carry the words around the shingle; position and length bounds say where the window
would lie, and comparing the words there settles it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.tables import read_table, row_key, spare_name, without_rows
from mailyard.llm.words import ALPHANUMERIC_LOWER, Words, batches, split_words
from mailyard.operators.marks import mark_table, marked
from mailyard.session import materialize, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Size of the broadcast table that tells tasks which shingles are wanted: 2 MiB.
FILTER_BITS = 24


def _item_windows(items: DataFrame) -> DataFrame:
    """(item, window, size, shingle, position): every shingle of every distinct item window.

    Windows of fewer than three words are listed under each of their single words.
    """

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, texts in batches(source):
            words = split_words(texts, ALPHANUMERIC_LOWER)
            plain = words.data.translate(ALPHANUMERIC_LOWER)
            grams = {n: words.grams(n)[0].view(np.int64) for n in (1, SHINGLE_WORDS)}
            rows = []
            for i, item in enumerate(others["item"].to_pylist()):
                low, high = int(words.offsets[i]), int(words.offsets[i + 1])
                size = min(WINDOW_WORDS, high - low)
                length = SHINGLE_WORDS if size >= SHINGLE_WORDS else 1
                for first in range(low, high - size + 1) if size else ():
                    text = b" ".join(plain[words.starts[k]:words.ends[k]] for k in range(first, first + size))
                    rows += [(item, text.decode(), size, int(grams[length][first + k]), k)
                             for k in range(size - length + 1)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(
                        zip(*rows), (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                    ["item", "window", "size", "shingle", "position"])

    return items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(cut, "item string, window string, size long, shingle long, position long").distinct()


def _found(words: Words, marks: tuple[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word numbers, hashes) of the shingles and single words that are marked."""
    places, hashes = [], []
    for n in (SHINGLE_WORDS, 1):
        grams, whole = words.grams(n)
        at = np.flatnonzero(marked(marks, grams) & whole)
        places.append(at)
        hashes.append(grams[at].view(np.int64))
    return np.concatenate(places), np.concatenate(hashes)


def _shingle_counts(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(shingle, n): how often each shingle of the items occurs in all documents."""
    shared = mark_table(windows, "shingle", FILTER_BITS)

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for _, texts in batches(source):
            values, counts = np.unique(_found(split_words(texts, ALPHANUMERIC_LOWER), marks)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["shingle", "n"])

    return docs.select(F.col("text").cast("binary").alias("text")) \
        .mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """One row per document (``place`` is null), and one per occurrence of a wanted shingle.

    An occurrence has its word number ``place`` in the document, up to nine words on
    either side in ``around``, and its own position ``at`` among those.
    """
    shared = mark_table(shingles, "shingle", FILTER_BITS)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def look(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for others, texts in batches(source):
            words = split_words(texts, ALPHANUMERIC_LOWER)
            plain = words.data.translate(ALPHANUMERIC_LOWER)
            found, hashes = _found(words, marks)
            owner = np.searchsorted(words.offsets, found, side="right") - 1
            low = np.maximum(found - WINDOW_WORDS + 1, words.offsets[owner])
            high = np.minimum(found + WINDOW_WORDS, words.offsets[owner + 1])
            around = [b" ".join(plain[words.starts[a]:words.ends[b - 1]].split()).decode()
                      for a, b in zip(low.tolist(), high.tolist())]
            count, total = np.diff(words.offsets), len(texts)
            rows = pa.array(np.concatenate([np.arange(total), owner]))
            none = pa.nulls(total, pa.int64())
            yield pa.RecordBatch.from_arrays([
                others["doc_id"].take(rows), others["text_key"].take(rows),
                pa.array(np.concatenate([count, count[owner]])),
                # A document's own row goes where its text's hash sends it and matches nothing.
                pa.concat_arrays([others["text_key"], pa.array(hashes)]),
                pa.concat_arrays([none, pa.array(found - words.offsets[owner])]),
                pa.concat_arrays([none, pa.array(found - low)]),
                pa.array([None] * total + around, pa.string()),
            ], ["doc_id", "text_key", "n_words", "shingle", "place", "at", "around"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(look, f"doc_id {kind}, text_key long, n_words long, shingle long, place long, at long, "
                          "around string")


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items): the item passages in every whole document.

    ``items`` lists the item_ids found, sorted as strings; ``n_hit`` counts the words
    that any found window covers. Words are runs of letters and digits, without regard to
    case; an item of fewer than ten words is one window. A null or empty text has no
    words; an item without words is never found, and one without an id counts in
    ``n_hit`` only. ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored. Equal rows of ``docs`` give one row, and an
    id with several texts gives one for each.
    """
    windows = materialize(_item_windows(items))
    # A window with a shingle that no document has can't occur; the inner join drops those
    # shingles, and comparing the words drops the rest.
    rarest = (windows.join(_shingle_counts(docs, windows), "shingle").groupBy("window", "size").agg(
        F.min(F.struct("n", "shingle", "position")).alias("rare"), F.collect_set("item").alias("found")))
    wanted = materialize(rarest.select(F.col("rare.shingle").alias("shingle"), "rare.position",
                                       "window", "size", "found"))
    first = F.col("at") - F.col("position")
    same = (first >= 0) & (F.array_join(F.slice(F.split("around", " "), F.greatest(first, F.lit(0)).cast("int") + 1,
                                                F.col("size").cast("int")), " ") == F.col("window"))
    hits = _candidates(docs, wanted).join(wanted, "shingle", "left").select(
        "doc_id", "text_key", "n_words",
        F.when(same, F.struct((F.col("place") - F.col("position")).alias("first"),
                              (F.col("place") - F.col("position") + F.col("size")).alias("end"))).alias("span"),
        F.when(same, F.col("found")).alias("found"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done.end, span.end).alias("end"),
            (done.n + F.greatest(span.end - F.greatest(done.end, span["first"]), F.lit(0))).alias("n")),
        lambda done: done.n)
    return hits.groupBy("doc_id", "text_key", "n_words").agg(
        F.collect_set("span").alias("spans"), F.collect_set("found").alias("found")).select(
        "doc_id", "n_words", covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("found"))).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of ``items``, with all their columns."""
    rows = docs.select(row_key().alias("doc_id"), "text")
    row = spare_name(docs)
    found = find_passages(rows, items).where(F.col("n_hit") > 0).select(F.col("doc_id").alias(row)).distinct()
    return without_rows(docs, stored(found, "contaminated"), row)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document, with the items found in digest form."""
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
