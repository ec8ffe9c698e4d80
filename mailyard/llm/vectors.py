"""Near-duplicate embeddings by an exact metric range join.

On unit vectors a cosine bound is a distance bound, so the triangle inequality applies.
Pivots split the vectors of a label into cells, each vector belonging to its nearest
pivot. A vector also visits every other cell that could hold one within reach. Each cell
then compares its visitors with its own vectors, apart from all other cells.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.components import connected_components
from mailyard.llm.tables import read_table
from mailyard.session import materialize

MIN_COSINE = 0.93
# Vectors a cell should hold, and the most that one task compares with as many others.
CELL_ROWS = 2000
MAX_PIVOTS = 1024


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_cells(classes: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """``classes`` with ``home``, the nearest pivot, and ``cells``, every pivot whose cell may hold a match."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def assign(source):
        for batch in source:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = _unit(part.column("embedding"))
                away = np.sqrt(np.maximum(2.0 - 2.0 * rows @ shared.value.T, 0.0))
                # A match lies within reach; its own pivot is at most that much nearer to it.
                visits = away <= away.min(axis=1, keepdims=True) + 2 * reach + 1e-6
                visits[np.arange(len(rows)), away.argmin(axis=1)] = True
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(away.argmin(axis=1)), pa.array([np.flatnonzero(v) for v in visits])],
                    [*part.schema.names, "home", "cells"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema.fields)
    return classes.mapInArrow(assign, f"{kinds}, home long, cells array<long>")


def match_block(rows: pa.Table, min_cosine: float) -> pa.Table:
    """(id, links, root) of one block's visitors: vectors linked here, and a shared name per linked group."""
    own = rows.column("own").to_numpy()
    visitors, owned = rows.filter(pa.array(~own)), rows.filter(pa.array(own))
    left, right = visitors.column("id").to_numpy(), owned.column("id").to_numpy()
    if not len(left) or not len(right):
        return pa.table({"id": left[:0], "links": left[:0], "root": left[:0]})
    near = (_unit(visitors.column("embedding").combine_chunks())
            @ _unit(owned.column("embedding").combine_chunks()).T) >= min_cosine
    near &= left[:, None] != right[None, :]
    links = near @ owned.column("copies").to_numpy()
    used = np.flatnonzero(links)
    near, roots, names = near[used], left[used].copy(), right.copy()
    top = np.iinfo(np.int64).max
    while len(used):  # the smallest name spreads over each linked group
        down = np.minimum(names, np.where(near, roots[:, None], top).min(axis=0))
        up = np.minimum(roots, np.where(near, down[None, :], top).min(axis=1))
        if (up == roots).all() and (down == names).all():
            break
        roots, names = up, down
    # Owned vectors join their group's name as well; their links are counted where they visit.
    linked = near.any(axis=0)
    return pa.table({"id": np.concatenate([left[used], right[linked]]),
                     "links": np.concatenate([links[used], np.zeros(linked.sum(), np.int64)]),
                     "root": np.concatenate([roots, names[linked]])})


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors`` (vec_id, embedding, label).

    Two rows link when their labels are equal and their cosine, in double precision, is at
    least ``min_cosine``. Rows with a null label, a null or zero vector, null or
    non-finite components link with nothing; so do vectors of different lengths. Rows
    that repeat a vec_id count as further vectors of that id. Equal vectors are compared
    once and counted with their copies.
    """
    spark = vectors.sparkSession
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
              & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))),
                           F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    ready = vectors.where(usable).select(
        "vec_id", F.struct("label", F.size("embedding").alias("length")).alias("kind"), "embedding")
    classes = materialize(ready.groupBy("kind", "embedding").agg(
        F.min("vec_id").cast("long").alias("id"), F.count(F.lit(1)).alias("copies")))
    blocks = None
    totals = classes.groupBy("kind.length").agg(F.count(F.lit(1)).alias("n"),
                                                F.countDistinct("kind.label").alias("labels")).collect()
    for length, n, labels in totals:
        same = classes.where(F.col("kind.length") == length)
        wanted = min(MAX_PIVOTS, -(-n // (labels * cell_rows)))
        chosen = same.select("embedding").orderBy(F.xxhash64("id")).limit(wanted).toArrow()
        part = _with_cells(same.select("kind.label", "id", "copies", "embedding"),
                           _unit(chosen.column("embedding").combine_chunks()), sqrt(2 - 2 * min_cosine))
        part = part.withColumn("length", F.lit(length))
        blocks = part if blocks is None else blocks.unionByName(part)
    if blocks is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").cast("long").alias("component_id"))
    placed = materialize(blocks)
    visits = placed.withColumn("cell", F.explode("cells"))
    cell = ["length", "label", "cell"]
    sizes = visits.groupBy(*cell).agg(
        F.ceil(F.count(F.lit(1)) / cell_rows).alias("across"),
        F.ceil(F.sum((F.col("home") == F.col("cell")).cast("long")) / cell_rows).alias("down")).where("down > 0")
    # A large cell becomes a grid of blocks: visitors choose a row, own vectors a column.
    sized = visits.join(sizes, cell)
    row, column = F.pmod(F.xxhash64("id"), "across"), F.pmod(F.xxhash64("id", F.lit(1)), "down")
    shown = [*cell, "id", "copies", "embedding"]
    grid = sized.select(*shown, F.lit(False).alias("own"), row.alias("i"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("down") - 1)).alias("j")).unionByName(
        sized.where("home = cell").select(
            *shown, F.lit(True).alias("own"), column.alias("j"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("across") - 1)).alias("i")))
    found = materialize(grid.groupBy(*cell, "i", "j").applyInArrow(
        lambda rows: match_block(rows, min_cosine), "id long, links long, root long"))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (classes.join(counted, "id", "left").join(groups, classes["id"] == groups["node"], "left").select(
        "kind", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    linked = ready.join(named, ["kind", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(vectors.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id")))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all stored embeddings; one vector of each group is kept."""
    return link_vectors(read_table(spark, base_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
