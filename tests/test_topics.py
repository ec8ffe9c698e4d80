"""Topics learned from word counts: the words that go together and how much of each text they make up."""

import numpy as np

from mailyard.operators.mixtures import learn_topics


def test_mixed_texts_give_their_topics_back(spark):
    # Made-up texts: each draws 80 words from three topics of 20 words, in parts of its own.
    random = np.random.default_rng(1)
    parts = random.dirichlet([0.4] * 3, 500)
    rows = []
    for i, part in enumerate(parts):
        drawn = 20 * random.choice(3, 80, p=part) + random.integers(0, 20, 80)
        words, counts = np.unique(drawn, return_counts=True)
        rows.append((str(i), words.tolist(), counts.astype(float).tolist()))
    texts = spark.createDataFrame(rows, "id string, words array<int>, counts array<double>")
    weights, found = learn_topics(texts, vocabulary=60, topics=3, rounds=30, seed=7)
    tops = [set(np.argsort(-column)[:20] // 20) for column in weights.T]
    assert sorted(map(list, tops)) == [[0], [1], [2]]
    order = np.argsort([top.pop() for top in tops])
    mixes = {r.id: np.array(r.parts)[order] for r in found.collect()}
    assert len(mixes) == 500 and all(abs(mix.sum() - 1) < 1e-6 for mix in mixes.values())
    assert np.mean([np.abs(mixes[str(i)] - part).max() for i, part in enumerate(parts)]) < 0.08
