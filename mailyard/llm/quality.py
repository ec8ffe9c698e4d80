"""Quality classification with a factorisation machine.

A text's features are its hashed words and a few statistics of its structure and size.
The model weighs every feature and, through low-rank vectors, every pair of features.
The sum over all pairs equals half of (the square of the sum minus the sum of squares),
so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.tables import fold, read_table
from mailyard.llm.words import SPACED_LOWER, batches, split_words

WORD_FEATURES = 1 << 12
STATISTICS = 10
FEATURES = WORD_FEATURES + STATISTICS
RANK = 8
ROWS_AT_ONCE = 128

# Columns: upper-case letters, digits, ASCII punctuation, line ends, non-ASCII bytes.
_KINDS = np.array([[bytes([b]).isupper(), bytes([b]).isdigit(),
                    32 < b < 127 and not bytes([b]).isalnum(), b == 10, b >= 128]
                   for b in range(256)], np.float64)


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: weighted hashed words, then statistics of its structure and size."""
    words = split_words(texts, SPACED_LOWER)
    counts = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(texts)), counts)
    cells = owner * WORD_FEATURES + (words.hashes >> np.uint64(52)).astype(np.int64)
    rows = np.bincount(cells, minlength=len(texts) * WORD_FEATURES).reshape(len(texts), -1)
    rows = np.log1p(rows).astype(np.float32)
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)
    extra = np.zeros((len(texts), STATISTICS), np.float32)
    for i, text in enumerate(texts):
        size, total = len(text or b""), int(counts[i])
        if not size:
            continue
        own = words.hashes[words.offsets[i]:words.offsets[i + 1]]
        lines = text.split(b"\n")
        kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / size
        extra[i, :5] = np.minimum(kinds * 4, 2)
        extra[i, 5:] = (np.log1p(size) / 10, np.log1p(total) / 10, size / max(total, 1) / 10,
                        len(np.unique(own)) / max(total, 1), len(set(lines)) / len(lines))
    return np.concatenate([rows, extra], axis=1)


@dataclass
class FactorisationMachine:
    """``bias``, one weight per feature, and one vector of length ``RANK`` per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        sums = rows @ self.vectors
        pairs = (sums ** 2 - (rows ** 2) @ (self.vectors ** 2)).sum(axis=1) / 2
        return self.bias + rows @ self.weights + pairs

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.logits(rows), -30, 30).astype(np.float64)))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12,
                rate: float = 0.01, decay: float = 1e-4) -> FactorisationMachine:
    """Fit on sparse rows (feature numbers, values) with Adam on the logistic loss."""
    random = np.random.default_rng(11)
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    values = [np.array([np.log(share / (1 - share))]), np.zeros(FEATURES),
              random.normal(0, 0.05, (FEATURES, RANK))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), ROWS_AT_ONCE):
            chosen = order[at:at + ROWS_AT_ONCE]
            dense = np.zeros((len(chosen), FEATURES))
            for row, i in zip(dense, chosen):
                row[rows[i][0]] = rows[i][1]
            machine = FactorisationMachine(float(values[0][0]), values[1], values[2])
            error = (machine.scores(dense) - labels[chosen]) / len(chosen)
            pulled = (dense ** 2).T @ error
            slopes = [np.array([error.sum()]), dense.T @ error,
                      dense.T @ (error[:, None] * (dense @ values[2])) - pulled[:, None] * values[2]]
            step += 1
            for value, slope, mean, square in zip(values, slopes, first, second):
                slope += decay * value
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(values[0][0]), values[1].astype(np.float32), values[2].astype(np.float32))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> FactorisationMachine | None:
    """Fit on at most ``sample_rows`` labelled texts, chosen by a hash of their id; None without any.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1). Only the chosen texts' features
    reach Spark's driver, at most 24 KiB a text.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        "quality", F.col("text").cast("binary").alias("text"))

    def features(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, block in batches(source):
            for at in range(0, len(block), ROWS_AT_ONCE):
                rows = text_features(block[at:at + ROWS_AT_ONCE])
                used = [np.flatnonzero(r) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [others["quality"].slice(at, ROWS_AT_ONCE),
                     pa.array([u.astype(np.uint16).tobytes() for u in used], pa.binary()),
                     pa.array([r[u].tobytes() for r, u in zip(rows, used)], pa.binary())],
                    ["quality", "numbers", "amounts"])

    found = texts.mapInArrow(features, "quality double, numbers binary, amounts binary") \
        .limit(2 * sample_rows).collect()
    found.sort(key=lambda r: (r.quality, bytes(r.numbers), bytes(r.amounts)))
    rows = [(np.frombuffer(r.numbers, np.uint16), np.frombuffer(r.amounts, np.float32)) for r in found]
    return fit_machine(rows, np.array([r.quality for r in found])) if rows else None


def score_quality(docs: DataFrame, machine: FactorisationMachine | None) -> DataFrame:
    """(doc_id, score): how likely each whole text is of good quality, one row per input row.

    Null and empty texts are scored like any other, on their size alone. Without a model
    every score is 0.5. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for others, block in batches(source):
            for at in range(0, len(block), ROWS_AT_ONCE):
                texts = block[at:at + ROWS_AT_ONCE]
                scores = np.full(len(texts), 0.5) if fitted is None else fitted.scores(text_features(texts))
                yield pa.RecordBatch.from_arrays(
                    [others["doc_id"].slice(at, ROWS_AT_ONCE), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labelled rows."""
    docs = read_table(spark, base_dir, "documents")
    machine = train_quality_model(docs.where(fold(F.col("doc_id"), 3) != 1),
                                  read_table(spark, base_dir, "labels"))
    return score_quality(docs, machine).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
