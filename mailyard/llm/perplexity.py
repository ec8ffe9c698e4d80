"""Scoring texts with language models learned from the corpus.

The base model knows how often each word occurs in all training texts. The second model
is a causal self-attention network over subword ids. It starts from the subwords'
frequencies and learns from every training text how the context shifts them: each task
learns from its own texts, and the tasks' weights are averaged after each round. Long
texts are read in overlapping windows, each token scored in one of them only. A text's
score is its log probability under the network.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.pieces import WordPieces
from mailyard.llm.tables import fold, read_table
from mailyard.llm.words import SPACED_LOWER, batches, split_words
from mailyard.session import stored

SMOOTHING = 0.1
# Frequent words whose counts are broadcast, 16 MB at most; rare words are joined.
COMMON_WORDS = 1_000_000
# Past a text's first window, each scored subword has at least WINDOW - STRIDE others before it.
WINDOW = 64
STRIDE = 48
WIDTH = 24
WINDOWS_AT_ONCE = 256
WINDOWS_A_STEP = 64
# Learning rate of each round; a round reads its own share of the training texts.
RATES = (0.02, 0.01, 0.005, 0.002)
# Every task sends its weights, so small tasks are joined until they have about this many words.
WORDS_A_TASK = 4_000_000
_SLOTS = 64
BEGIN, END = 1, 2
_DIGIT = 32  # a subword's rank is written as three digits of this base


def _plain(text: bytes | None) -> str:
    """The text's words, A to Z in lower case, with single spaces."""
    return b" ".join((text or b"").lower().split()).decode()


def _row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows``, and the sum of the ``values`` of each."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # 16-bit numbers sort in linear time
    ordered = rows[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return ordered[starts], np.add.reduceat(values[order], starts, axis=0)


@dataclass
class AttentionModel:
    """One layer of causal self-attention that predicts a subword's rank digit by digit.

    ``ranks`` orders subwords by frequency; ``priors`` hold the log frequency of each
    digit given the ones before it. The context's state adds to those.
    """

    ranks: np.ndarray
    priors: list[np.ndarray]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, counts: np.ndarray) -> AttentionModel:
        """A model that knows the subwords' frequencies and nothing of their context yet."""
        order = np.argsort(-counts, kind="stable")
        ranks = np.empty(len(counts), np.int64)
        ranks[order] = np.arange(len(counts))
        cube = np.zeros(_DIGIT ** 3)
        cube[:len(counts)] = counts[order] + SMOOTHING
        cube = cube.reshape(_DIGIT, _DIGIT, _DIGIT)
        with np.errstate(divide="ignore", invalid="ignore"):
            priors = [np.log(part / part.sum(axis=-1, keepdims=True)) for part in
                      (cube.sum(axis=(1, 2)), cube.sum(axis=2), cube)]
        priors = [np.maximum(np.nan_to_num(p, nan=-30.0), -30.0).astype(np.float32).reshape(-1, _DIGIT) for p in priors]
        random = np.random.default_rng(5)
        shapes = {"tokens": (_DIGIT ** 3, WIDTH), "places": (WINDOW, WIDTH), "mix": (WIDTH, 3 * WIDTH),
                  "out": (WIDTH, WIDTH), "digit0": (WIDTH, _DIGIT), "digit1": (WIDTH, _DIGIT),
                  "digit2": (WIDTH, _DIGIT)}
        weights = {name: random.normal(0, 0.3 if name == "tokens" else 0.15, shape).astype(np.float32)
                   for name, shape in shapes.items()}
        weights["gate1"] = np.ones((_DIGIT, WIDTH), np.float32)
        weights["gate2"] = np.ones((_DIGIT ** 2, WIDTH), np.float32)
        return cls(ranks, priors, weights)

    def run(self, before: np.ndarray, ranks: np.ndarray, wanted: np.ndarray,
            slopes: dict | None = None) -> np.ndarray:
        """Log probability of the ``wanted`` ones of ``ranks``, each after the ranks ``before`` it.

        The three have a row per window. With ``slopes``, also puts the mean loss's
        gradient for every weight there; those of tables are pairs of (rows, their gradients).
        """
        w, size, shape = self.weights, np.float32(WIDTH ** -0.5), (*before.shape, WIDTH)
        state = w["tokens"][before] + w["places"]
        mixed = (state.reshape(-1, WIDTH) @ w["mix"]).reshape(*before.shape, 3 * WIDTH)
        query, key, value = np.split(mixed, 3, axis=2)
        attention = query @ key.transpose(0, 2, 1)
        np.exp(attention * size, out=attention)
        attention *= np.tri(WINDOW, dtype=np.float32)
        attention /= attention.sum(axis=2, keepdims=True)
        seen = attention @ value
        context = np.tanh(state.reshape(-1, WIDTH) + seen.reshape(-1, WIDTH) @ w["out"])[wanted.ravel()]
        ranks = ranks[wanted]
        total = np.zeros(len(ranks), np.float32)
        pull = np.zeros_like(context)
        heads = [ranks * 0, ranks // _DIGIT ** 2, ranks // _DIGIT]
        digits = [ranks // _DIGIT ** 2, ranks // _DIGIT % _DIGIT, ranks % _DIGIT]
        rows = np.arange(len(ranks))
        for level, (head, digit) in enumerate(zip(heads, digits)):
            gated = context * w[f"gate{level}"][head] if level else context
            powers = gated @ w[f"digit{level}"]
            powers += self.priors[level][head]
            total += powers[rows, digit]
            np.exp(powers, out=powers)
            sums = powers @ np.ones(_DIGIT, np.float32)
            total -= np.log(sums)
            if slopes is not None:
                powers /= sums[:, None]
                powers[rows, digit] -= 1
                powers /= len(ranks)
                slopes[f"digit{level}"] = gated.T @ powers
                back = powers @ w[f"digit{level}"].T
                if level:
                    slopes[f"gate{level}"] = _row_sums(head, back * context)
                    back *= w[f"gate{level}"][head]
                pull += back
        if slopes is not None:
            whole = np.zeros((wanted.size, WIDTH), np.float32)
            whole[wanted.ravel()] = pull * (1 - context ** 2)
            slopes["out"] = seen.reshape(-1, WIDTH).T @ whole
            into_seen = (whole @ w["out"].T).reshape(shape)
            into_attention = into_seen @ value.transpose(0, 2, 1)
            into_attention = attention * (into_attention - (into_attention * attention).sum(axis=2, keepdims=True)) * size
            into = np.concatenate([into_attention @ key, into_attention.transpose(0, 2, 1) @ query,
                                   attention.transpose(0, 2, 1) @ into_seen], axis=2).reshape(-1, 3 * WIDTH)
            slopes["mix"] = state.reshape(-1, WIDTH).T @ into
            whole += into @ w["mix"].T
            slopes["places"] = whole.reshape(shape).sum(axis=0)
            slopes["tokens"] = _row_sums(before.ravel(), whole)
        return total

    def windows(self, texts: list[np.ndarray], stride: int,
                order: np.random.Generator | None = None, size: int = WINDOWS_AT_ONCE) -> Iterator[tuple]:
        """(text, ranks before, ranks, which count) of ``size`` windows at a time, a row per window.

        Each text is BEGIN, its ids and END; each rank after BEGIN counts in one window.
        """
        lengths = np.array([len(t) + 1 for t in texts])
        joined = self.ranks[np.concatenate([part for t in texts for part in ((BEGIN,), t, (END,))] +
                                           [np.zeros(WINDOW, np.int64)]).astype(np.int64)]
        begins = np.cumsum(lengths + 1) - lengths - 1
        windows = 1 + np.maximum(0, -(-(lengths - WINDOW) // stride))
        owner = np.repeat(np.arange(len(texts)), windows)
        offsets = (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)) * stride
        if order is not None:
            mixed = order.permutation(len(owner))
            owner, offsets = owner[mixed], offsets[mixed]
        step = np.arange(WINDOW)
        for at in range(0, len(owner), size):
            own, offset = owner[at:at + size], offsets[at:at + size, None]
            places = begins[own][:, None] + offset + step
            counted = (offset + step < lengths[own][:, None]) & ((offset == 0) | (step >= WINDOW - stride))
            yield own, joined[places], joined[places + 1], counted

    def learn(self, blocks: Iterable[list[np.ndarray]], rate: float) -> np.ndarray:
        """Learn once from every subword of all texts, with Adam; returns how often each rank was read."""
        random = np.random.default_rng(3)
        first = {n: np.zeros_like(v) for n, v in self.weights.items()}
        second = {n: np.zeros_like(v) for n, v in self.weights.items()}
        seen = np.zeros(_DIGIT ** 3)
        step = 0
        for texts in blocks:
            for _, before, ranks, counted in self.windows(texts, WINDOW, random, WINDOWS_A_STEP):
                step += 1
                slopes: dict[str, np.ndarray | tuple] = {}
                self.run(before, ranks, counted, slopes)
                seen += np.bincount(before[counted], minlength=len(seen))
                pace = np.float32(rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step))
                for name, slope in slopes.items():
                    rows, slope = slope if isinstance(slope, tuple) else (slice(None), slope)
                    first[name][rows] += np.float32(0.1) * (slope - first[name][rows])
                    second[name][rows] += np.float32(0.01) * (slope ** 2 - second[name][rows])
                    self.weights[name][rows] -= pace * first[name][rows] / (np.sqrt(second[name][rows]) + np.float32(1e-8))
        return seen

    def log10_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each text's subword ids followed by the end."""
        sums = np.zeros(len(texts))
        for own, before, ranks, counted in self.windows(texts, STRIDE):
            scores = self.run(before, ranks, counted)
            sums += np.bincount(np.repeat(own, counted.sum(axis=1)), scores, len(texts))
        return sums / np.log(10)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in ``texts``, A to Z without regard to case."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in batches(source):
            words = split_words(block, SPACED_LOWER)
            plain = words.data.translate(SPACED_LOWER)
            _, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            found = [plain[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(counts)], ["word", "n"])

    return texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _hashed(vocabulary: DataFrame) -> DataFrame:
    def add(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, block in batches(source, "word"):
            yield pa.RecordBatch.from_arrays(
                [pa.array(split_words(block, SPACED_LOWER).hashes.view(np.int64)), others["n"]], ["hash", "n"])

    return vocabulary.mapInArrow(add, "hash long, n long")


def _learn_round(texts: DataFrame, fitted: AttentionModel, model: Broadcast, rate: float) -> None:
    """Let every task learn from its ``texts``, then move ``fitted`` to the average of their weights.

    A task counts by the subwords it read; for a subword's own weights, by how often it read that one.
    """
    start = texts.sparkSession.sparkContext.broadcast(fitted)
    names = [name for name in fitted.weights if name != "tokens"]
    shape = "slot long, sums binary"

    def learn(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordPieces(model.value)
        before = start.value
        own = AttentionModel(before.ranks, before.priors, {n: v.copy() for n, v in before.weights.items()})
        seen = own.learn((encoder.ids([_plain(text) for text in block]) for _, block in batches(source)), rate)
        if seen.any():
            moved = {n: own.weights[n] - before.weights[n] for n in own.weights}
            sums = np.concatenate([(moved["tokens"] * seen[:, None]).ravel(), seen, [seen.sum()],
                                   *(moved[n].ravel() * seen.sum() for n in names)]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_SLOTS), pa.int64()), pa.array([p.tobytes() for p in np.array_split(sums, _SLOTS)])],
                ["slot", "sums"])

    def add(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in source:
            for slot, sums in zip(batch.column("slot").to_pylist(), batch.column("sums").to_pylist()):
                totals[slot] = totals.get(slot, 0) + np.frombuffer(sums, np.float32).astype(np.float64)
        for slot, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([slot]), pa.array([total.tobytes()])], ["slot", "sums"])

    rows = texts.mapInArrow(learn, shape).repartition("slot").mapInArrow(add, shape).collect()
    if rows:
        sums = np.concatenate([np.frombuffer(r.sums) for r in sorted(rows, key=lambda r: r.slot)])
        size = _DIGIT ** 3
        tokens, seen, total, rest = np.split(sums, [size * WIDTH, size * (WIDTH + 1), size * (WIDTH + 1) + 1])
        fitted.weights["tokens"] += (tokens.reshape(size, WIDTH) / np.maximum(seen, 1)[:, None]).astype(np.float32)
        ends = np.cumsum([fitted.weights[n].size for n in names])[:-1]
        for name, part in zip(names, np.split(rest / total, ends)):
            fitted.weights[name] += part.reshape(fitted.weights[name].shape).astype(np.float32)


def _train(training: DataFrame, vocabulary: DataFrame, words: int, documents: int, model: Broadcast) -> AttentionModel:
    """Start from subword counts over all words and learn from all texts, each in one round."""

    def pieces(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordPieces(model.value)
        counts = np.zeros(encoder.library.get_piece_size())
        for others, block in batches(source, "word"):
            ids = encoder.ids([word.decode() for word in block])
            counts += np.bincount(np.concatenate(ids), np.repeat(others["n"].to_numpy(), list(map(len, ids))), len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    size = WordPieces(model.value).library.get_piece_size()
    counts = np.zeros(size)
    for row in vocabulary.mapInArrow(pieces, "id long, n double").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    counts[END] += documents
    fitted = AttentionModel.start(counts)
    tasks = max(training.sparkSession.sparkContext.defaultParallelism, words // WORDS_A_TASK)
    share = F.pmod(F.xxhash64("text"), F.lit(len(RATES)))
    for turn, rate in enumerate(RATES):
        _learn_round(training.where(share == turn).select(F.col("text").cast("binary").alias("text")).coalesce(tasks),
                     fitted, model, rate)
    return fitted


def score_texts(docs: DataFrame, training: DataFrame, model_file: str) -> DataFrame:
    """Token counts and log10 probabilities of every whole text of ``docs``.

    Columns: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words, A to Z without regard to case, and one end per text. ``base_score``
    sums log10 of each token's smoothed share of all tokens of ``training``; ``n_known``
    counts the tokens that occur there. ``score`` is the log10 probability of the text's
    subwords and its end under the attention network, which learns from all of ``training``.
    A null text is empty and has the end only. There is one output row per input row; both
    inputs need ``doc_id`` and ``text``, others are ignored. ``model_file`` names the subwords.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    vocabulary = stored(count_words(training), "words")
    documents = training.count()
    words, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total = words + documents
    scale = total + SMOOTHING * (distinct + (documents > 0) + 1)
    network = spark.sparkContext.broadcast(_train(training, vocabulary, words, documents, model))

    # The smallest count that at most COMMON_WORDS words reach; distinct counts are few.
    least, above = 1, 0
    for n, held in vocabulary.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        above += held
        if above > COMMON_WORDS:
            least = n + 1
            break
    counts = _hashed(vocabulary)
    frequent = counts.where(F.col("n") >= least).toArrow().sort_by("hash")
    common = spark.sparkContext.broadcast((frequent.column("hash").to_numpy(), frequent.column("n").to_numpy()))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, amounts = common.value
        encoder = WordPieces(model.value)
        for others, block in batches(source):
            words = split_words(block, SPACED_LOWER)
            sizes = np.diff(words.offsets)
            own = words.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            known = hashes[at] == own if len(hashes) else np.zeros(len(own), bool)
            owner = np.repeat(np.arange(len(block)), sizes)
            logs = np.log10((amounts[at[known]] + SMOOTHING) / scale) if len(hashes) else np.zeros(0)
            rare = np.flatnonzero(~known)
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=len(block))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                others["doc_id"], pa.array(sizes + 1), pa.array(np.bincount(owner[known], minlength=len(block))),
                pa.array(np.bincount(owner[known], logs, len(block))),
                pa.array(network.value.log10_probabilities(encoder.ids([_plain(text) for text in block]))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(own[rare])),
            ], ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    rows = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    seldom = rows.select("row", F.explode("rare").alias("hash")).join(
        counts.where(F.col("n") < least), "hash", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / scale)).alias("more_score"))
    end = float(np.log10((documents + SMOOTHING) / scale))
    return rows.join(seldom, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(documents > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0)) + end).alias("base_score"),
        "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine of ten folds."""
    docs = read_table(spark, base_dir, "documents")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_texts(docs, docs.where(fold(F.col("doc_id"), 10) != 0), model_file)
    return scored.select("doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
