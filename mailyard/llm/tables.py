"""Reading corpus tables and splitting rows into training and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.operators.marks import mark_table, may_be_marked


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Fold of a row, from 0 up to ``folds`` - 1: the CRC-32 of its key's text. Null keys are in 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def row_key() -> Column:
    """What tells rows of a documents table apart: the id and 128 bits of the text's hashes."""
    return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")),
                       *(F.xxhash64(F.lit(seed), "text").cast("string") for seed in (1, 2)))


def named_rows(docs: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows that ``keys`` may name, all others): ``docs`` told apart where its rows lie.

    ``column`` holds :func:`row_key` values; the first part has it as a further column, so it
    must not be the name of one in ``docs``. A few rows that ``keys`` doesn't name may be in
    the first part, none that it names in the second.
    """
    maybe = may_be_marked(mark_table(keys.select(F.xxhash64(column).alias("hash")), "hash"), F.xxhash64(row_key()))
    return docs.where(maybe).withColumn(column, row_key()), docs.where(~maybe)


def without_rows(docs: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names by :func:`row_key`; only a few others move."""
    named, rest = named_rows(docs, dropped, column)
    return rest.unionByName(named.join(dropped, column, "left_anti").drop(column))


def spare_name(docs: DataFrame, name: str = "row") -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
