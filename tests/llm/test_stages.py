"""What the cleaning stages keep: odd tables, clashing column names, repeated rows. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from mailyard.llm import contamination, language, passages, similar

# Names that the stages might take for columns of their own.
CLASHING = ["row", "_row", "__row", "_id", "_key", "_text", "key", "kept", "firsts", "masks", "cut", "extra", "hash", "own", "group", "shingle"]
SCHEMA = "doc_id long, text string, lang string, " + ", ".join(f"{name} int" for name in CLASHING)


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, *range(len(CLASHING))) for i, text, lang in rows], SCHEMA)


def sentence(pick: random.Random, count: int) -> str:
    return " ".join("".join(pick.choices("abcdefghilmnorstu", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    passage = sentence(pick, 40)
    texts = [sentence(pick, 60) for _ in range(6)]
    return [*enumerate(texts), (6, f"{sentence(pick, 20)} {passage}"), (7, f"{passage} {sentence(pick, 20)}"), (8, texts[0]), (8, texts[0]),
            (3, texts[3]), (None, texts[4]), (9, None), (9, None), (10, ""), (11, "12 34")]


STAGES = {
    "language": language.keep_identified,
    "near duplicates": similar.keep_one_of_each,
    "repeated passages": passages.cut_repeats,
    "benchmark passages": lambda docs: contamination.drop_contaminated(
        docs, docs.sparkSession.createDataFrame([("a", "no such passage anywhere")], "item_id string, text string")),
}


@pytest.mark.parametrize("name", STAGES)
def test_columns_with_names_the_stages_use_themselves(spark, rows, name):
    docs = table(spark, [(i, text, "xx") for i, text in rows])
    kept = STAGES[name](docs)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert found and all(tuple(row)[3:] == tuple(range(len(CLASHING))) for row in found)
    assert STAGES[name](docs.where("false")).count() == 0


def test_nothing_is_rejected_without_known_languages(spark, rows):
    docs = table(spark, [(i, text, None) for i, text in rows])
    assert language.keep_identified(docs).count() == len(rows)


def test_texts_without_letters_are_rejected(spark, rows):
    docs = table(spark, [(i, text, "xx") for i, text in rows])
    assert {row.text for row in language.keep_identified(docs).collect()} == {text for _, text in rows if text and "12" not in text}


def test_one_row_of_each_group_stays(spark, rows):
    kept = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in similar.keep_one_of_each(table(spark, [(i, t, None) for i, t in rows])).collect())
    texts = [t or "" for _, t in rows]
    assert kept == sorted([*((i, texts[i]) for i in range(8)), (9, ""), (10, ""), (11, "12 34")])


def test_passages_are_cut_with_and_without_a_length(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, t in rows[:8]], "doc_id long, text string").selectExpr("*", "length(text) as n_chars")
    for given in (docs, docs.drop("n_chars")):
        for row in passages.cut_repeats(given).collect():
            text = rows[row.doc_id][1]
            assert len(row.text.split()) == (20 if row.doc_id > 5 else 60) and row.text.strip() in text
            assert "n_chars" not in given.columns or row.n_chars == len(row.text)


def test_pipeline_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
