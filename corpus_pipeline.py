"""Cleans a table of documents for language-model training, one written stage after another.

Each stage takes all rows its predecessor kept. The last one turns the texts into the
ids a model trains on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mailyard.llm import contamination, language, passages, pieces, similar
from mailyard.llm.tables import read_table
from mailyard.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similar.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that occur in several places out of the texts."""
    return passages.cut_repeats(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items."""
    return contamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every text as subword ids: (doc_id, text, pieces)."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("subword ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
