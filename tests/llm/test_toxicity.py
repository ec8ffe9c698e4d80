"""Restoring disguised words and scoring toxic texts. All texts are made up, the harsh words too."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from mailyard.llm import toxicity

PLAIN = ["the", "garden", "was", "full", "of", "people", "and", "music", "little", "wooden", "bridge", "summer", "i", "a"]
HARSH = ["grumbolt", "snivek", "dorfling"]
SCHEMA = "doc_id long, text string, toxic int, words string"


def made_up_texts(count: int) -> list[tuple[str, int]]:
    pick = random.Random(2)
    texts = []
    for i in range(count):
        words = pick.choices(PLAIN, k=pick.randint(5, 40))
        if i % 3 == 0:
            words.insert(pick.randrange(len(words)), pick.choice(HARSH))
        texts.append((" ".join(words) + ".", int(i % 3 == 0)))
    return texts


@pytest.fixture(scope="module")
def restorer():
    texts = [text.encode() for text, _ in made_up_texts(600)]
    counts = np.bincount(toxicity.symbol_runs(texts), minlength=toxicity.SYMBOLS ** toxicity.ORDER)
    return toxicity.Restorer(toxicity.surprise_table(counts))


@pytest.mark.parametrize("written, meant", [
    ("a 5n1v3k!", "a snivek!"), ("d o r f l i n g", "dorfling"), ("d.o.r.f.l.i.n.g", "dorfling"),
    ("SNIVEEEEK", "snivek"), ("in 1999, 12.5 and +1 555", "in 1999, 12.5 and +1 555"), ("Été à Paris", "Été à Paris"), ("", "")])
def test_disguised_words(restorer, written, meant):
    assert restorer.restore(written.encode()).decode() == meant


def test_decoding_finds_the_cheapest_reading(restorer):
    """Against all readings of a lattice, one by one."""
    surprise = np.array(restorer.surprise)
    for piece in ["5n1v3k", "br1dg3", "4nd|0", "w00d3n", "888a1"]:
        groups = [(m[1], len(m[0])) for m in toxicity._GROUPS.finditer(piece)]
        costs = []
        for reading in itertools.product(*(restorer._options(c, n, False) for c, n in groups)):
            text = "".join(part for part, _ in reading)
            total, context = sum(cost for _, cost in reading), 0
            for symbol in toxicity._SYMBOL[np.frombuffer(text.encode() + b" ", np.uint8)].tolist():
                if symbol or context % toxicity.SYMBOLS:
                    total += surprise[context, symbol]
                    context = (context * toxicity.SYMBOLS + symbol) % toxicity.SYMBOLS ** 3
            costs.append((total, text))
        assert restorer.decode(piece, False) == min(costs)[1]


def test_held_out_texts_plain_and_disguised(spark):
    texts = made_up_texts(900)
    rows = [(i, text, label, "x") for i, (text, label) in enumerate(texts)] + [(None, "of music", 0, "x"), (3, None, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("doc_id < 600").select("doc_id", "toxic")
    model = toxicity.train_toxicity_model(docs.drop("toxic"), labels)
    swapped = str.maketrans("oie", "013")
    for disguise in (str, lambda text: text.translate(swapped), lambda text: " ".join(
            "-".join(word) if word in HARSH else word for word in text.split())):
        held = spark.createDataFrame([(i, disguise(texts[i][0])) for i in range(600, 900)], "doc_id long, text string")
        found = {row.doc_id: row.score for row in toxicity.score_toxicity(held, model).collect()}
        right = sum((found[i] >= 0.5) == bool(texts[i][1]) for i in found)
        assert right >= 0.97 * len(found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1, "x"), (None, "", 0, "x"), (2, "1" * 100_000 + "a", 1, "x"), (2, "l" * 50_000, 1, "x")],
                                 SCHEMA)
    model = toxicity.train_toxicity_model(docs, docs.select("doc_id", "toxic"))
    assert all(0 <= row.score <= 1 for row in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.train_toxicity_model(docs, docs.where("false").select("doc_id", "toxic")) is None
    assert [row.score for row in toxicity.score_toxicity(docs, None).collect()] == [0.0] * 4
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0
