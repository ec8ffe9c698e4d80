"""The bit table of hashes: every marked hash is found, whichever batch of rows it came in."""

import numpy as np
from pyspark.sql import functions as F

from mailyard.operators.marks import mark_table, marked


def test_marks_of_all_batches_are_kept(spark):
    hashes = spark.range(3000).select(F.xxhash64("id").alias("hash"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        table = mark_table(hashes, "hash", 20).value
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    own = np.array([r.hash for r in hashes.collect()]).view(np.uint64)
    assert marked(table, own).all()
    assert np.unpackbits(np.frombuffer(table[1], np.uint8)).sum() == len(np.unique(own >> np.uint64(44)))
