"""Latent Dirichlet allocation over many texts, learned by variational Bayes on Spark.

A round goes once over all texts. Each task brings the topic mixes of its own texts closer to
the topics, many at a time, and sums how much of each word belongs to each topic there. The sums over all tasks are the
next topics. Only these, a number per word and topic, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.session import stored

# Texts are worked on in groups of about this many words, which bounds the temporary arrays.
WORDS_AT_ONCE = 1 << 15
# Steps that a text's mix takes toward the topics in each round. It goes on from where the last
# round left it, so these are few.
STEPS = 4
PRIOR = -1  # stands for a word where the mixes' logs are summed


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log gamma function, for positive ``x``."""
    far = x + 6
    square = 1 / (far * far)
    return np.log(far) - 0.5 / far - square * (1 / 12 - square / 120) - sum(1 / (x + i) for i in range(6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Derivative of :func:`digamma`, for positive ``x``."""
    far = x + 6
    square = 1 / (far * far)
    return 1 / far + square / 2 + square / far * (1 / 6 - square / 30) + sum(1 / (x + i) ** 2 for i in range(6))


def _similar_lengths(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of texts of similar ``sizes``, a group at a time; a very long text stands alone."""
    order = np.argsort(sizes, kind="stable")
    ordered, first = sizes[order], 0
    while first < len(order):
        room = first + max(1, WORDS_AT_ONCE // int(ordered[first] * 1.25 + 4))
        last = min(room, int(np.searchsorted(ordered, ordered[first] * 1.25 + 4, "right")))
        yield order[first:last]
        first = last


@dataclass
class Topics:
    """``words`` has a row per word and a column per topic; ``prior`` is what a text has of each before its words."""

    words: np.ndarray
    prior: np.ndarray

    def leanings(self) -> np.ndarray:
        """How strongly each word speaks for each topic, a row per word."""
        return np.exp(np.maximum(digamma(self.words) - digamma(self.words.sum(axis=0)), -30)).astype(np.float32)

    def fit_prior(self, mean_logs: np.ndarray, texts: int) -> None:
        """Move the prior toward the texts' mixes by one Newton step, given the mean log of each topic's part."""
        slope = texts * (digamma(self.prior.sum()) - digamma(self.prior) + mean_logs)
        bend = -texts * trigamma(self.prior)
        shared = (slope / bend).sum() / (1 / (texts * trigamma(self.prior.sum())) + (1 / bend).sum())
        moved = self.prior - (slope - shared) / bend
        if (moved > 0).all():
            self.prior = moved


def mix_texts(leanings: np.ndarray, prior: np.ndarray, mixes: np.ndarray, sizes: np.ndarray,
              words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bring the texts' ``mixes`` closer to the topics; returns how much of each word they give each topic.

    A mix is the number of a text's words that belong to each topic, prior included. Text after
    text has the next ``sizes`` of the ``words``, each ``counts`` times. The sums have a row per
    word and aren't yet multiplied by its leanings.
    """
    prior = prior.astype(np.float32)
    totals = np.zeros(leanings.shape)
    begins = np.cumsum(sizes) - sizes
    for texts in _similar_lengths(sizes):
        step = np.arange(sizes[texts].max())
        held = step < sizes[texts][:, None]
        places = begins[texts][:, None] + np.where(held, step, 0)
        own, amounts = words[places], np.where(held, counts[places], 0).astype(np.float32)
        near, mix = leanings[own], mixes[texts]
        for turn in range(STEPS + 1):
            part = np.exp(np.maximum(digamma(mix), -50))
            rates = amounts / np.matmul(near, part[:, :, None])[:, :, 0]
            if turn < STEPS:
                mix = prior + part * np.matmul(rates[:, None, :], near)[:, 0]
        mixes[texts] = mix
        for topic in range(len(prior)):
            totals[:, topic] += np.bincount(own.ravel(), (rates * part[:, topic, None]).ravel(), len(totals))
    return totals


def learn_topics(texts: DataFrame, vocabulary: int, topics: int, rounds: int, seed: int) -> tuple[np.ndarray, DataFrame]:
    """(weight of each word in each topic, (id, parts) of each text, whose parts sum to 1).

    ``texts`` (id, words array<int>, counts array<double>) have at least one word each; words are
    numbers below ``vocabulary``, without repeats in one text. Each of the ``rounds`` reads all texts.
    """
    spark = texts.sparkSession
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered_texts")
    total = texts.count()
    fitted = Topics(np.random.default_rng(seed).gamma(100, 0.01, (vocabulary, topics)), np.full(topics, 1 / topics))
    # Partitioned by row once, so that only the mixes move between tasks in a round.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = texts.select("row", "words", "counts").repartition(partitions, "row").persist()
    held.count()
    flat = F.aggregate("counts", F.lit(0.0), lambda a, n: a + n) / topics
    mixes = held.select("row", F.array_repeat((flat + 1 / topics).cast("float"), topics).alias("parts"))
    for _ in range(rounds):
        leanings = fitted.leanings()
        shared = spark.sparkContext.broadcast((leanings, fitted.prior))

        def read(source: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            lean, prior = shared.value
            totals, logs = np.zeros(lean.shape), np.zeros(len(prior))
            for batch in source:
                words = batch.column("words")
                mix = batch.column("parts").flatten().to_numpy().reshape(-1, len(prior)).copy()
                totals += mix_texts(lean, prior, mix, pc.list_value_length(words).to_numpy().astype(np.int64),
                                    words.flatten().to_numpy(), batch.column("counts").flatten().to_numpy())
                logs += (digamma(mix) - digamma(mix.sum(axis=1, keepdims=True))).sum(axis=0, dtype=np.float64)
                yield _rows(batch.column("row"), pa.nulls(len(mix), pa.int32()), mix)
            used = np.flatnonzero(totals.any(axis=1))
            yield _rows(pa.nulls(len(used) + 1, pa.int64()), pa.array([*used.tolist(), PRIOR], pa.int32()),
                        np.vstack([totals[used], logs]))

        found = stored(held.join(mixes, "row").mapInArrow(read, "row long, word int, parts array<float>"), "mixes")
        sums = found.where("word is not null").groupBy("word").agg(
            F.array(*(F.sum(F.col("parts")[k].cast("double")) for k in range(topics))).alias("parts")).toArrow()
        word = sums.column("word").to_numpy()
        values = np.array(sums.column("parts").to_pylist())
        fitted.words = np.full(leanings.shape, 1 / topics)
        fitted.words[word[word != PRIOR]] += values[word != PRIOR] * leanings[word[word != PRIOR]]
        fitted.fit_prior(values[word == PRIOR][0] / total, total)
        mixes = found.where("word is null").select("row", "parts")
    whole = F.aggregate("parts", F.lit(0.0), lambda a, n: a + n)
    parts = stored(texts.select("row", "id").join(mixes, "row").select(
        "id", F.transform("parts", lambda n: n / whole).alias("parts")), "topic_parts")
    held.unpersist()
    return fitted.words, parts


def _rows(row: pa.Array, word: pa.Array, parts: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(parts.ravel().astype(np.float32)))
    return pa.RecordBatch.from_arrays([row, word, lists], ["row", "word", "parts"])
