"""Language identification with a string kernel.

Two texts are alike when they share many distinct byte n-grams (the blended spectrum
kernel over n-gram presence). The kernel is approximated through landmark texts
(Nyström), on which one ridge regression per language is fitted. Landmarks and
regression weights fold into one weight per n-gram and language, so scoring a block of
texts is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.tables import fold, read_table, row_key, spare_name, without_rows
from mailyard.llm.words import batches
from mailyard.session import stored

UNDETERMINED = "und"
DIMENSIONS = 1 << 15
LONGEST_GRAM = 4
ROWS_AT_ONCE = 64
# Below this a text fits no learned language clearly; even chance among four is 0.25.
MIN_SCORE = 0.3
# Letters stay (lower-cased), every other ASCII byte becomes a word boundary.
_LETTERS = bytes(b if b >= 128 or bytes([b]).isalpha() else 32 for b in range(256)).lower()
_PIECE = 1 << 20


def gram_presence(texts: list[bytes | None]) -> np.ndarray:
    """One row per text with 1.0 for every hashed n-gram of 1 to 4 bytes that occurs in it."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts):
        data = np.frombuffer(b" " + (text or b"").translate(_LETTERS) + b" ", np.uint8)
        for at in range(0, len(data), _PIECE):
            piece = data[at:at + _PIECE + LONGEST_GRAM - 1].astype(np.uint32)
            codes = piece
            for n in range(1, LONGEST_GRAM + 1):
                if n > 1:
                    codes = codes[:-1] * np.uint32(0x01000193) + piece[n - 1:] + np.uint32(n)
                row[(codes * np.uint32(0x9E3779B1)) >> np.uint32(17)] = 1.0
    return rows


@dataclass
class LanguageModel:
    """``weights``: one row per hashed n-gram, one column per entry of ``languages``."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability-like scores, one row per text and one column per language."""
        present = gram_presence(texts)
        margins = present @ self.weights / np.sqrt(present.sum(axis=1, keepdims=True))
        powers = np.exp(6.0 * (margins - margins.max(axis=1, keepdims=True)).astype(np.float64))
        return powers / powers.sum(axis=1, keepdims=True)


def fit_kernel(bits: list[bytes], languages: list[str], landmarks: int = 256,
               ridge: float = 1e-3) -> LanguageModel:
    """Fit one kernel ridge regression per language on packed n-gram presence rows."""
    known = sorted(set(languages))
    packed = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1)

    def unit(rows: np.ndarray) -> np.ndarray:
        present = np.unpackbits(rows, axis=1).astype(np.float32)
        return present / np.sqrt(present.sum(axis=1, keepdims=True))

    chosen = np.random.default_rng(7).permutation(len(packed))[:landmarks]
    marks = unit(packed[chosen])
    kernel = np.concatenate([unit(packed[i:i + 256]) @ marks.T for i in range(0, len(packed), 256)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    targets = np.where(np.array(languages)[:, None] == np.array(known)[None, :], 1.0, -1.0)
    balance = 1.0 / np.unique(languages, return_counts=True)[1][np.searchsorted(known, languages)]
    weighted = features * balance[:, None]
    solved = np.linalg.solve(weighted.T @ features + ridge * np.eye(features.shape[1]),
                             weighted.T @ targets)
    return LanguageModel(known, (marks.T @ (whiten @ solved)).astype(np.float32))


def train_language_model(labelled: DataFrame, per_language: int = 400,
                         sample_rows: int = 4000) -> LanguageModel | None:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang); None without usable rows.

    At most ``per_language`` texts of each language and ``sample_rows`` in all, chosen by
    a hash of their id. Only their n-gram presence bits (4 KiB a text) reach Spark's driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (usable.select("doc_id", "lang").withColumn("_rank", rank)
              .where(F.col("_rank") <= per_language)
              .orderBy("_rank", "lang").limit(sample_rows).select("doc_id").distinct())
    texts = usable.join(F.broadcast(chosen), "doc_id").select(
        "lang", F.col("text").cast("binary").alias("text"))

    def pack(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, block in batches(source):
            for at in range(0, len(block), ROWS_AT_ONCE):
                rows = np.packbits(gram_presence(block[at:at + ROWS_AT_ONCE]).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [others["lang"].slice(at, ROWS_AT_ONCE), pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["lang", "bits"])

    rows = texts.mapInArrow(pack, "lang string, bits binary").limit(2 * sample_rows).collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.bits)))
    return fit_kernel([bytes(r.bits) for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score): the language of every whole text, one row per input row.

    A null text or one without any letter is ``und`` with score 0, as is every text
    when there is no model. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for others, block in batches(source):
            for at in range(0, len(block), ROWS_AT_ONCE):
                texts = block[at:at + ROWS_AT_ONCE]
                readable = others["_letters"].slice(at, ROWS_AT_ONCE).to_pylist()
                names, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                if fitted is not None:
                    scores = fitted.scores(texts)
                    names = [fitted.languages[i] if ok else UNDETERMINED
                             for i, ok in zip(scores.argmax(axis=1), readable)]
                    best = np.where(readable, scores.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [others["doc_id"].slice(at, ROWS_AT_ONCE), pa.array(names, pa.string()), pa.array(best)],
                    ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", letters.alias("_letters"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language can be told.

    The model learns from the rows' own ``lang``. Texts without a letter are rejected, and
    those that no learned language fits with a score of ``min_score``. Where no row has a
    ``lang`` and a text, there is nothing to learn from and every row stays.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    row = spare_name(docs)
    known = identify_languages(docs.select(row_key().alias("doc_id"), "text"), model)
    rejected = known.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)).select(
        F.col("doc_id").alias(row)).distinct()
    return without_rows(docs, stored(rejected, "unidentified"), row)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the labelled rows."""
    docs = read_table(spark, base_dir, "documents")
    model = train_language_model(docs.where(fold(F.col("doc_id"), 4) != 2))
    return identify_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
