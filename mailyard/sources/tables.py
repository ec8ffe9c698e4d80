"""Reading and writing the stored tables of an archive folder.

An archive folder holds one Parquet table per name (``<base>/<name>.parquet``):
``mail_files`` (a listed directory tree), ``mbox_files``, ``mail_rows`` (the stored
mail table) and ``parsed_messages`` (typed headers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import schema


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of an archive folder with its declared schema (if it has one)."""
    reader = spark.read
    declared = schema.TABLES.get(name)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(base, name))


def spread_over_cores(scan: DataFrame) -> DataFrame:
    """Deal a scanned table's rows out to every core, for small tables stored in one piece.

    This shuffles all its bytes. Large tables are better written in smaller row groups
    or more files, which are read in parallel without a shuffle.
    """
    return scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)


def read_mail_table(spark: SparkSession, source: str, spread: bool = False) -> DataFrame:
    """Full scan of a stored mail table, skipping rows that hold no raw message.

    Rows with an empty (zero-byte) raw are kept here; the parser skips them. The
    ``isNotNull`` filter is pushed into the Parquet scan. ``spread`` deals the rows out
    to all cores first (see :func:`spread_over_cores`).
    """
    rows = spark.read.schema(schema.MAIL_ROWS).parquet(source).where(F.col("raw").isNotNull())
    return spread_over_cores(rows) if spread else rows


def write_mail_table(mails: DataFrame, target: str) -> None:
    """Replace a stored mail table: old rows are dropped, every given mail is written."""
    mails.write.mode("overwrite").parquet(target)
