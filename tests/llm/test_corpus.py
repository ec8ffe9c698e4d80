"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mailyard import session
from datafolders import data_path
from mailyard.llm import contamination, language, passages, perplexity, pieces, quality, similar, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
# Column names that operators use inside; as extra input columns they must not matter.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, own int, text_key int, shingle int"


def made_up_texts() -> list[str | None]:
    """Made-up texts: unique ones, copies, near copies, shared passages and odd rows."""
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdeghilmnorstu", k=pick.randint(2, 8))) for _ in range(900)]
    write = lambda n: " ".join(pick.choices(words, k=n))
    passage, base = write(60), write(300).split()
    near = []
    for _ in range(12):
        changed = list(base)
        changed[pick.randrange(300)] = "other"
        near.append(" ".join(changed))
    shared = [f"{write(50)}\n{passage}  {write(40)}" for _ in range(5)]
    return [*(write(pick.randint(40, 200)) for _ in range(12)), *near, *shared, near[0], near[0].upper(),
            (write(40) + "\n") * 3, "la " * 120, "two words", "two words", "Élan vital!", "", "", None, None, "  \n ", "1234",
            write(9000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "made up", 1, i, i, i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_groups_of_similar_documents_match_all_pairs(docs):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = lower_words(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {tuple(r) for r in similar.link_documents(docs).collect()}
    assert found == {(i, len(s), group[i]) for i, s in enumerate(sets)}
    assert {r.doc_id for r in similar.keep_one_of_each(docs).collect()} == set(group)


def test_links_do_not_depend_on_the_order_of_rows(spark, monkeypatch):
    def reordered(source):
        for batch in source:
            yield batch.take(pa.array(np.random.default_rng().permutation(batch.num_rows)))

    def stored(df, name):  # like a shuffle on a cluster: another order each time the rows are read
        kept = session.stored(df, name)
        return kept.coalesce(1).mapInArrow(reordered, kept.schema) if name == "shingles" else kept

    monkeypatch.setattr(similar, "stored", stored)
    pick = random.Random(3)
    rows = []
    for i in range(0, 60, 3):  # made-up texts: one, the same in capitals, and a near copy
        text = " ".join("".join(pick.choices("abcdeghil", k=6)) for _ in range(80))
        rows += [(i, text), (i + 1, text.upper()), (i + 2, f"{text} more")]
    found = similar.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i - i % 3) for i in range(60)}


def test_one_leader_connects_a_large_group(spark, monkeypatch):
    verified, compared = similar._verified, []

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(similar, "_verified", counted)
    pick = random.Random(5)
    # Made-up near copies: each has another word changed.
    base = ["".join(pick.choices("abcdeghil", k=6)) for _ in range(200)]
    rows = [(i, " ".join([*base[:3 * i], "other", *base[3 * i + 1:]])) for i in range(60)]
    found = similar.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 60
    assert sum(compared) < 5 * 60


def test_few_comparisons_connect_loosely_similar_texts(spark, monkeypatch):
    verified, compared = similar._verified, []

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(similar, "_verified", counted)
    pick = random.Random(6)
    # Made-up near copies: each has four other words changed, so they are similar to the first text only.
    base = ["".join(pick.choices("abcdeghil", k=6)) for _ in range(200)]
    rows = [(0, " ".join(base))]
    for i in range(1, 150):
        changed = {at + pick.randrange(40) for at in (5, 55, 105, 155)}
        rows.append((i, " ".join(f"other{i}" if at in changed else word for at, word in enumerate(base))))
    found = similar.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 150
    assert sum(compared) < 5 * 150


def test_repeated_rows_and_ids_keep_one_whole_text(spark, tmp_path):
    pick = random.Random(4)
    # Made-up texts of one language.
    first, second, third = (" ".join("".join(pick.choices("abcdeghil", k=6)) for _ in range(80)) for _ in range(3))
    rows = [(1, first), (1, first), (2, second), (3, f"{second} more"), (3, third), (4, third.upper()), (4, "12 34"),
            (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "aa", 0) for i, t in rows], "doc_id long, text string, lang string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, third)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    one_each = [(1, first), (2, second), (3, third), (4, "12 34"), (5, None)]
    assert sorted(map(tuple, similar.keep_one_of_each(docs).select("doc_id", "text").collect()), key=str) == one_each
    kept = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == [(1, first), (2, second)]


def test_repeated_passages_match_counting_every_window(docs):
    words = [(text or "").encode().split() for text in made_up_texts()]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = set()
    for doc_id, own in enumerate(words):
        gone = {k for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for k in range(i, i + 35)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected.add((doc_id, len(own), len(gone), hashlib.sha256(kept).hexdigest()))
    rows = passages.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(words)
    cut = passages.cut_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(words)


def test_frequent_minimisers_change_no_result(docs, monkeypatch):
    usual = sorted(map(tuple, passages.remove_repeats(docs).drop("text").collect()))
    monkeypatch.setattr(passages, "FREQUENT_RUNS", 1)
    assert sorted(map(tuple, passages.remove_repeats(docs).drop("text").collect())) == usual


def test_benchmark_passages_match_searching_every_window(spark, docs):
    texts = made_up_texts()
    items = [(1, " ".join(texts[0].split()[5:25])), (2, texts[24].upper()), (10, "Two, words"), (3, None), (4, " "),
             (5, "never seen in any of these texts " * 3)]
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        own = lower_words((text or "").replace(",", " "))
        for i in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    found = {r.doc_id: r for r in contamination.find_passages(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc_id, text in enumerate(texts):
        own = lower_words((text or "").replace("!", " "))
        hits = [(i, w) for w in windows for i in range(len(own)) if tuple(own[i:i + len(w)]) == w]
        row = found[doc_id]
        assert row.n_words == len(own)
        assert row.n_hit == len({k for i, w in hits for k in range(i, i + len(w))})
        assert row["items"] == sorted(set().union(*(windows[w] for _, w in hits)))


def test_token_counts_equal_the_library_and_are_kept(spark, docs, tmp_path):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    special = spark.createDataFrame([(90, "a <|endoftext|> b<|startoftext|>"), (None, "It's 12 o'clock…")],
                                    "doc_id long, text string")
    both = docs.select("doc_id", "text").unionByName(special)
    library = Tokenizer.from_file(file)
    expected = Counter((r.doc_id, len((r.text or "").encode()),
                        len(library.encode(r.text or "", add_special_tokens=False))) for r in both.collect())
    cache = str(tmp_path / "cache")
    assert Counter(map(tuple, token_counts.count_tokens(both, file, cache).collect())) == expected
    size = spark.read.parquet(cache).count()
    assert Counter(map(tuple, token_counts.count_tokens(both, file, cache).collect())) == expected
    assert spark.read.parquet(cache).count() == size


def test_a_second_run_encodes_nothing(spark):
    first = token_counts.document_token_counts(spark, data_path("odd")).collect()
    cached = spark.read.parquet(token_counts.lasting_cache(spark)).count()
    assert sorted(token_counts.document_token_counts(spark, data_path("odd")).collect()) == sorted(first)
    assert spark.read.parquet(token_counts.lasting_cache(spark)).count() == cached > 0


def test_tracing_pieces_keeps_only_open_places():
    lattice = pieces.Lattice(open(PIECES, "rb").read())
    text, trace = pieces.SPACE + pieces.SPACE.join(["storage", "capacity", "delivery"] * 80), {}
    lattice.cover(text, 0, len(text), [("", 0)], trace)
    assert 0 < len(trace) <= lattice.longest


def test_pieces_equal_the_library_whatever_the_chunk(docs):
    texts = {i: t or "" for i, t in enumerate(made_up_texts())}
    library = pieces.WordPieces(open(PIECES, "rb").read()).library
    for chunk in (pieces.CHUNK_CHARS, 700):
        encoded = pieces.decode_pieces(pieces.encode_pieces(docs, PIECES, chunk), PIECES).collect()
        assert len(encoded) == len(texts)
        for row in encoded:
            assert row.pieces == library.encode(texts[row.doc_id])
            assert row.decoded == texts[row.doc_id]


def test_base_scores_match_counting(docs):
    training = docs.where("doc_id % 3 != 0")
    words = {i: [*lower_words(t), None] for i, t in enumerate(made_up_texts())}
    counts = Counter(w for i, own in words.items() if i % 3 for w in own)
    scale = counts.total() + 0.1 * (len(counts) + 1)
    for row in perplexity.score_texts(docs, training, PIECES).collect():
        own = words[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / scale) for w in own))
        assert row.score < 0


def test_scores_follow_the_context_in_short_texts(spark):
    # Made-up texts in which each word decides the next one; all are shorter than a window.
    ring = "house water green seven music paper under light stone river".split()
    texts = [" ".join((ring * 2)[i % 10:i % 10 + 8]) for i in range(20_000)]
    training = spark.createDataFrame(list(enumerate(f"{t} {i}" for i, t in enumerate(texts))), "doc_id long, text string")
    asked = spark.createDataFrame([(1, texts[0]), (2, " ".join(reversed(texts[0].split())))], "doc_id long, text string")
    ordered, mixed = perplexity.score_texts(asked, training.coalesce(1), PIECES).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(mixed.base_score)
    assert ordered.score > mixed.score + 3


def test_languages_and_quality_are_learned(spark):
    pick = random.Random(2)
    sounds = {"aa": ["ba", "la", "ma", "ta"], "oo": ["sko", "jor", "nö", "ky"]}
    rows = []
    for i in range(240):
        lang = "aa" if i % 2 else "oo"
        text = " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(30))
        rows.append((i, text.replace(" ", "!! ").upper() if i % 3 == 0 else text, lang, int(i % 3 != 0)))
    rows += [(900, None, "aa", 1), (901, "", None, None), (902, "12 !?", "oo", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    model = language.train_language_model(table.where("doc_id % 4 != 2"))
    found = {r.doc_id: r for r in language.identify_languages(table, model).collect()}
    held = [r for r in rows if r[0] % 4 == 2 and r[0] < 900]
    assert sum(found[r[0]].lang_pred == r[2] for r in held) >= 0.95 * len(held)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    machine = quality.train_quality_model(table.where("doc_id % 4 != 2"), table.select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(table, machine).collect()}
    assert sum((scores[r[0]] >= 0.5) == r[3] for r in held) >= 0.9 * len(held)
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(rows)


def test_empty_tables_give_empty_results(nothing, tmp_path):
    items = nothing.selectExpr("doc_id item_id", "text")
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    assert similar.link_documents(nothing).count() == 0
    assert passages.remove_repeats(nothing).count() == 0
    assert contamination.find_passages(nothing, items).count() == 0
    assert token_counts.count_tokens(nothing, file, str(tmp_path / "cache")).count() == 0
    assert pieces.encode_pieces(nothing, PIECES).count() == 0
    assert perplexity.score_texts(nothing, nothing, PIECES).count() == 0
    assert language.identify_languages(nothing, language.train_language_model(nothing)).count() == 0
    assert quality.score_quality(nothing, quality.train_quality_model(nothing, nothing.selectExpr("doc_id", "own quality"))).count() == 0
