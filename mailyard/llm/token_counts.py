"""Token counts of texts, kept in a cache table so that no text is ever encoded twice.

A stored count belongs to the digest of a text's normalised content and the digest of
the tokenizer that made it. A run counts only distinct contents that the cache lacks for
this tokenizer, appends them, and reads every row's count from the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.tables import read_table
from mailyard.llm.words import batches
from mailyard.session import checkpoint_root

TOKEN_LIMIT = 2048
CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
# Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def tokenizer_digest(definition: bytes) -> str:
    """Digest of a tokenizer's definition and of the library version that runs it."""
    return hashlib.sha256(definition + tokenizers.__version__.encode()).hexdigest()


def content_digest(text: Column) -> Column:
    """Digest of a text with every run of ASCII white space as one space, none at its ends."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")), 256)


class WordCounts(dict):
    """Token counts of words, each encoded the first time it is looked up."""

    def __init__(self, definition: bytes) -> None:
        super().__init__()
        self.tokenizer = tokenizers.Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = len(self.tokenizer.encode(word.decode(), add_special_tokens=False))
        return count


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text, one row per input row; null counts as empty.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that drops white space between
    words, so a text has as many tokens as its words have one by one. No begin, end or
    padding tokens are added and nothing is truncated; special strings inside a text
    count as the library reads them. ``cache`` is the folder of the stored counts, made
    by the first run. Repeated and null ``doc_id`` values are kept; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    version = tokenizer_digest(definition)
    shared = spark.sparkContext.broadcast(definition)

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(shared.value)
        for others, texts in batches(source):
            totals = [sum(map(counts.__getitem__, (text or b"").split())) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [others["content"], pa.array([version] * len(texts), pa.string()),
                 pa.array(np.array(totals, np.int64))], ["content", "tokenizer", "n_tokens"])

    contents = docs.select(content_digest(F.col("text")).alias("content"), "text").dropDuplicates(["content"])
    if _exists(spark, cache):
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        contents = contents.join(stored, "content", "left_anti")
    contents.select("content", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # A run that another one overlapped may have stored a content's count twice.
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    keyed = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        content_digest(F.col("text")).alias("content"))
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def lasting_cache(spark: SparkSession) -> str:
    """The folder of counts that all runs share, below the folder the cluster names for checkpoints.

    Its keys are digests of the text and of the tokenizer, so no entry ever becomes stale.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return f"{(shared or checkpoint_root(spark)).rstrip('/')}/token-counts"


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context of 2,048."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file,
                          lasting_cache(spark))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
