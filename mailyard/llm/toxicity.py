"""Toxicity of texts whose authors may have disguised their words.

Disguised words are read as the output of a noisy channel: someone meant a plain word, and
letters were swapped for look-alikes ("1d10t"), spread out ("i d i o t") or repeated
("idiooot"). Each disguised piece becomes a lattice of what its characters may stand for.
The likeliest path through it, by a character model of the whole corpus, replaces the
piece, and a linear model on words then scores the restored text.

Most text has a single reading, itself, so only pieces with a choice are decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.tables import fold, read_table
from mailyard.llm.words import ALPHANUMERIC_LOWER, batches, split_words

# What a look-alike may stand for, besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Costs of the channel in nats: a look-alike, and a real space between spread letters.
SWAP_COST, SPACE_COST = 1.0, 1.0
# A run of this many equal letters is no plain spelling.
REPEATS = 3

# Symbols of the character model: a word's border, a to z, any other letter's bytes, a digit.
SYMBOLS = 29
BORDER, OTHER, DIGIT = 0, 27, 28
_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else OTHER if b >= 128
                    else DIGIT if 48 <= b <= 57 else BORDER for b in range(256)], np.uint8)
ORDER = 4
_DISCOUNT = 5.0


def symbol_runs(texts: list[bytes | None]) -> np.ndarray:
    """Codes of all runs of four symbols in ``texts``; borders in a row count as one."""
    symbols = _SYMBOL[np.frombuffer(b" ".join([b"", *(t or b"" for t in texts), b""]), np.uint8)]
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] != BORDER) | (symbols[:-1] != BORDER)
    symbols = symbols[kept].astype(np.int32)
    codes = np.zeros(max(len(symbols) - ORDER + 1, 0), np.int32)
    for i in range(ORDER):
        codes = codes * SYMBOLS + symbols[i:len(symbols) - ORDER + 1 + i]
    return codes


def surprise_table(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of each symbol after each three, from counts of runs of four.

    Rare contexts lean on the next shorter one.
    """
    counts = counts.reshape((SYMBOLS,) * ORDER).astype(np.float64)
    shares = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        own = counts.sum(axis=tuple(range(ORDER - order)))
        shares = (own + _DISCOUNT * shares) / (own.sum(axis=-1, keepdims=True) + _DISCOUNT)
    return -np.log(shares).astype(np.float32)


def train_characters(docs: DataFrame) -> np.ndarray:
    """The surprise table of all texts in ``docs``. At most ``29**4`` counts reach Spark's driver."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SYMBOLS ** ORDER, np.int64)
        for _, block in batches(source):
            codes, n = np.unique(symbol_runs(block), return_counts=True)
            table[codes] += n
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used])], ["code", "n"])

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "code long, n long") \
        .groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS ** ORDER, np.int64)
    counts[found["code"].to_numpy()] = found["n"].to_numpy()
    return surprise_table(counts)


# Bytes that a disguised word may hold; a separator stands alone between spread letters.
_PIECE = np.array([bytes([b]).isalnum() or b >= 128 or chr(b) in LOOK_ALIKES for b in range(256)])
_LETTER = np.array([bytes([b]).isalpha() or b >= 128 for b in range(256)])
_DISGUISE = np.array([chr(b) in LOOK_ALIKES for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_GROUPS = re.compile(r"(.)\1*", re.DOTALL)
_SPREAD_LETTERS = 3


class Restorer:
    """Restores disguised words by the character model's ``surprise`` table."""

    def __init__(self, surprise: np.ndarray) -> None:
        self.surprise = surprise.reshape(-1, SYMBOLS).tolist()
        self.decode = lru_cache(maxsize=1 << 16)(self._decode)

    def _options(self, character: str, length: int, spread: bool) -> list[tuple[str, float]]:
        """What a run of equal characters may stand for, each with the channel's cost."""
        if character.isascii() and character.isalpha():
            return [(character * n, 0.0) for n in ((length,) if length < REPEATS else range(1, REPEATS))]
        options = [(character * length, 0.0)]
        if character in LOOK_ALIKES:
            options += [(meant * n, SWAP_COST * length) for meant in LOOK_ALIKES[character]
                        for n in range(1, min(length, REPEATS - 1) + 1)]
        elif spread and ord(character) < 128:
            options = [(character, SPACE_COST), ("", 0.0)]
        return options

    def _decode(self, piece: str, spread: bool) -> str:
        """The likeliest plain reading of a piece, by a Viterbi search over the last three symbols."""
        size = SYMBOLS ** (ORDER - 1)
        # Context -> (cost, reading as a chain of parts)
        paths: dict[int, tuple[float, tuple | None]] = {BORDER: (0.0, None)}
        for group in [*_GROUPS.finditer(piece), None]:
            options = [(" ", 0.0)] if group is None else self._options(group[1], len(group[0]), spread)
            step: dict[int, tuple[float, tuple | None]] = {}
            for context, (cost, chain) in paths.items():
                for text, channel in options:
                    total, at = cost + channel, context
                    for symbol in _SYMBOL[np.frombuffer(text.encode("latin-1"), np.uint8)].tolist() if text else ():
                        if symbol == BORDER and at % SYMBOLS == BORDER:
                            continue
                        total += self.surprise[at][symbol]
                        at = (at * SYMBOLS + symbol) % size
                    if at not in step or total < step[at][0]:
                        step[at] = (total, (chain, text))
            paths = step
        # The border after the piece is not part of it.
        chain = min(paths.values(), key=lambda path: path[0])[1][0]
        parts = []
        while chain is not None:
            chain, text = chain
            parts.append(text)
        return "".join(reversed(parts))

    def restore(self, text: bytes) -> bytes:
        """``text`` with every disguised piece replaced by its likeliest reading."""
        data = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _PIECE[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return text
        letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
        disguises = np.concatenate(([0], np.cumsum(_DISGUISE[data])))
        lower = _LOWER[data]
        again = np.zeros(len(data) + 1, np.int64)
        again[3:] = np.cumsum((lower[2:] == lower[1:-1]) & (lower[1:-1] == lower[:-2]) & _LETTER[data[2:]] & (data[2:] < 128)) \
            if len(data) > 2 else again[3:]
        has_letter = letters[ends] > letters[starts]
        odd = has_letter & ((disguises[ends] > disguises[starts]) | (again[ends] > again[np.minimum(starts + 2, ends)]))
        # Single characters, each one byte after the last, are the letters of a spread word.
        single = (ends - starts == 1) & (has_letter | (disguises[ends] > disguises[starts]))
        joined = np.zeros(len(starts) + 1, bool)
        joined[1:-1] = single[1:] & single[:-1] & (starts[1:] == ends[:-1] + 1)
        first = np.flatnonzero(single & ~joined[:-1])
        last = np.flatnonzero(single & ~joined[1:])
        long = last - first + 1 >= _SPREAD_LETTERS
        pieces = [(int(starts[i]), int(ends[i]), False) for i in np.flatnonzero(odd & ~single)]
        pieces += [(int(starts[a]), int(ends[b]), True) for a, b in zip(first[long], last[long])]
        if not pieces:
            return text
        parts, at = [], 0
        for start, end, spread in sorted(pieces):
            parts += [text[at:start], self.decode(text[start:end].lower().decode("latin-1"), spread).encode("latin-1")]
            at = end
        return b"".join([*parts, text[at:]])


@dataclass
class ToxicityModel:
    """``surprise`` restores texts; each word in ``words`` (sorted hashes) adds its weight once."""

    surprise: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes | None], restorer: Restorer) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        if len(self.words):
            for i, own in enumerate(known_words(texts, self.words, restorer)):
                margins[i] += self.weights[own].sum()
        return 1.0 / (1.0 + np.exp(-np.clip(margins, -30, 30)))


def text_words(texts: list[bytes | None], restorer: Restorer) -> list[np.ndarray]:
    """Sorted hashes of the distinct words of each restored text."""
    words = split_words([restorer.restore(text or b"") for text in texts], ALPHANUMERIC_LOWER)
    return [np.unique(words.hashes[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:])]


def known_words(texts: list[bytes | None], vocabulary: np.ndarray, restorer: Restorer) -> list[np.ndarray]:
    """Places in ``vocabulary`` of the words each restored text has."""
    words = split_words([restorer.restore(text or b"") for text in texts], ALPHANUMERIC_LOWER)
    places = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    places[vocabulary[places] != words.hashes] = -1
    rows = [np.unique(places[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    return [row[row >= 0] for row in rows]


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, size: int, decay: float = 0.01,
                steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on word presence by Adam over all rows: (weights, bias).

    ``decay`` keeps the weights of words small that only few texts have, such as those of
    one text's copies.
    """
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    words = np.concatenate(rows) if len(rows) else np.zeros(0, np.int64)
    share = float(np.clip(labels.mean(), 0.001, 0.999))
    values = np.append(np.zeros(size), np.log(share / (1 - share)))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        margins = np.bincount(owner, values[words], len(rows)) + values[-1]
        error = 1.0 / (1.0 + np.exp(-np.clip(margins, -30, 30))) - labels
        slope = np.append(np.bincount(words, error[owner], size) + decay * values[:-1], error.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:-1], float(values[-1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, vocabulary: int = 2000,
                         sample_rows: int = 50_000) -> ToxicityModel | None:
    """Fit on the labelled texts of ``docs``; None without any.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). The character model reads all of
    ``docs``. The classifier learns from at most ``sample_rows`` labels, chosen by a hash of
    their id: their texts choose the ``vocabulary`` words that tell toxic texts best, and
    only these words' places in the vocabulary reach Spark's driver.
    """
    surprise = train_characters(docs)
    shared = docs.sparkSession.sparkContext.broadcast(surprise)
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "doc_id")

    def words(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for others, block in batches(source):
            found = text_words(block, restorer)
            toxic = np.repeat(others["toxic"].to_numpy(), [len(own) for own in found])
            values, owner = np.unique(np.concatenate(found), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(np.bincount(owner, toxic, len(values))),
                 pa.array(np.bincount(owner, 1 - toxic, len(values)))], ["word", "toxic", "clean"])

    totals = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if totals[0] is None:
        return None
    toxic, clean = totals[0] + 1, totals[1] + 1
    # How far a word's share among toxic texts lies from its share among clean ones, in standard errors.
    both = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    distance = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(both * (1 / toxic + 1 / clean))
    counts = texts.select("toxic", "text").mapInArrow(words, "word long, toxic double, clean double") \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    chosen = np.sort(counts.orderBy(distance.desc(), "word").limit(vocabulary).select("word").toArrow()["word"].to_numpy()
                     .view(np.uint64))
    if not len(chosen):
        return ToxicityModel(surprise, chosen, np.zeros(0), float(np.log(toxic / clean)))

    def places(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for others, block in batches(source):
            found = known_words(block, chosen, restorer)
            yield pa.RecordBatch.from_arrays([others["toxic"], pa.array(found, pa.list_(pa.int64()))], ["toxic", "places"])

    rows = texts.select("toxic", "text").mapInArrow(places, "toxic double, places array<long>") \
        .limit(2 * sample_rows).collect()
    rows.sort(key=lambda row: (row.toxic, row.places))
    weights, bias = fit_weights([np.array(row.places, np.int64) for row in rows],
                                np.array([row.toxic for row in rows]), len(chosen))
    return ToxicityModel(surprise, chosen, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, one row per input row.

    Null and empty texts get the score of a text without known words. Without a model every
    score is 0. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        restorer = fitted and Restorer(fitted.surprise)
        for others, block in batches(source):
            scores = fitted.scores(block, restorer) if fitted else np.zeros(len(block))
            yield pa.RecordBatch.from_arrays([others["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labelled rows."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels")
    model = train_toxicity_model(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
