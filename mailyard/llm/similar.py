"""Near-duplicate documents: an exact join on the Jaccard similarity of their shingle sets.

Shingles are ordered from rare to frequent. Two sets that are similar enough share a
shingle in their prefixes, the first fifth of that order, so only prefix shingles are
joined. The sets' sizes and the shared shingle's place in each bound the overlap they
can have, and the pairs that remain are compared once, on their whole texts.

Groups of copies would make a pair of every two members. Instead each shared shingle
first proposes one of its texts to all others, then ever more of them to those still
unconnected. Connected texts need no further comparison, so at the end only pairs between
different groups are left, and each pair is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.components import connected_components
from mailyard.llm.tables import named_rows, read_table, row_key, spare_name
from mailyard.llm.words import SPACED_LOWER, batches, mix, split_words
from mailyard.operators.marks import mark_table, marked
from mailyard.session import stored

SHINGLE_WORDS = 5
# Sets link when PERCENT of the size of their union is in both.
PERCENT = 80
# A shared shingle proposes one of its texts to the others that have it, then this many times more each time.
MORE_LEADERS = 64
# Cells of the table of approximate shingle frequencies, 16 MiB whatever the input.
FREQUENCY_BITS = 22
_SLOTS = 64


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than five words make one shingle."""
    words = split_words(texts, SPACED_LOWER)
    grams = words.grams(SHINGLE_WORDS)[0]
    sets = []
    for low, high in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        # Past its last whole shingle, a text's n-gram hashes would run into the next text.
        if high - low >= SHINGLE_WORDS:
            sets.append(np.unique(grams[low:high - SHINGLE_WORDS + 1]))
        else:
            whole = np.zeros(min(high - low, 1), np.uint64)
            for word in words.hashes[low:high]:
                whole = mix(whole + word)
            sets.append(whole)
    return sets


def _frequencies(texts: DataFrame) -> Broadcast:
    """Broadcast how many texts have a shingle, in a table of cells that shingles share by hash."""
    size = (1 << FREQUENCY_BITS) // _SLOTS
    pack = lambda counts: pa.compress(counts.tobytes(), "zstd", asbytes=True)

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FREQUENCY_BITS, np.uint32)
        for _, block in batches(source):
            cells = (np.concatenate(shingle_sets(block)) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
            np.add.at(table, cells, np.uint32(1))
        if table.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_SLOTS), pa.int64()), pa.array([pack(r) for r in table.reshape(_SLOTS, size)])],
                ["slot", "counts"])

    def add(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in source:
            for slot, counts in zip(batch.column("slot").to_pylist(), batch.column("counts").to_pylist()):
                sums[slot] = sums.get(slot, 0) + np.frombuffer(pa.decompress(counts, 4 * size, "zstd"), np.uint32)
        for slot, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([slot]), pa.array([pack(counts)])], ["slot", "counts"])

    table = np.zeros((_SLOTS, size), np.uint32)
    shape = "slot long, counts binary"
    for row in texts.select("text").mapInArrow(count, shape).repartition("slot").mapInArrow(add, shape).collect():
        table[row.slot] = np.frombuffer(pa.decompress(row.counts, 4 * size, "zstd"), np.uint32)
    return texts.sparkSession.sparkContext.broadcast(table.tobytes())


def _prefixes(block: list[bytes | None], frequencies: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """(set size, set digest, prefix shingles from rare to frequent) of each text."""
    counts = np.frombuffer(frequencies, np.uint32)
    for own in shingle_sets(block):
        size = len(own)
        digest = int(mix(own.sum(dtype=np.uint64)[None] + np.uint64(size))[0].view(np.int64))
        order = np.lexsort((own, counts[(own >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]))
        yield size, digest, own[order[:size - -(-PERCENT * size // 100) + 1]] if size else own


def _shared_shingles(texts: DataFrame, frequencies: Broadcast) -> Broadcast:
    """Mark the prefix shingles that two different sets have."""

    def emit(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in batches(source):
            rows = list(_prefixes(block, frequencies.value))
            owners = np.repeat(np.array([r[1] for r in rows]), [len(r[2]) for r in rows])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([r[2] for r in rows]).view(np.int64)), pa.array(owners)], ["shingle", "own"])

    shared = texts.select("text").mapInArrow(emit, "shingle long, own long").groupBy("shingle").agg(
        F.min("own").alias("low"), F.max("own").alias("high")).where("low != high")
    return mark_table(shared, "shingle", 27)


def _documents(texts: DataFrame, frequencies: Broadcast, shared: Broadcast) -> DataFrame:
    """(doc_id, text_key, own, size, shingles, places): each text's set and its shared prefix shingles."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def emit(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, block in batches(source):
            rows = list(_prefixes(block, frequencies.value))
            places = [np.flatnonzero(marked(shared.value, prefix)) for _, _, prefix in rows]
            yield pa.RecordBatch.from_arrays(
                [others["doc_id"], others["text_key"], pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[2][p].view(np.int64) for r, p in zip(rows, places)], pa.list_(pa.int64())),
                 pa.array(places, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "own", "size", "shingles", "places"])

    return texts.mapInArrow(emit, f"doc_id {kind}, text_key long, own long, size long, "
                                  "shingles array<long>, places array<long>")


def _kept_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(own, text) of the sets in ``wanted`` (own, text_key); other texts stay where they are."""
    keys = mark_table(wanted.select(F.xxhash64("text_key").alias("key")), "key")

    def keep(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            yield batch.filter(pa.array(marked(keys.value, batch.column("key").to_numpy().view(np.uint64))))

    near = texts.select("text_key", F.xxhash64("text_key").alias("key"), "text") \
        .mapInArrow(keep, "text_key long, key long, text binary").dropDuplicates(["text_key"])
    return near.join(wanted, "text_key").select("own", "text")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted shingle sets are similar enough; most that aren't fail a bound first."""
    needed = PERCENT * (len(a) + len(b)) / (100 + PERCENT)
    # Suffix bound: split by hash range, the sets share at most the smaller part of each range.
    ranges = [np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=64) for s in (a, b)]
    return np.minimum(*ranges).sum() >= needed and len(np.intersect1d(a, b, assume_unique=True)) >= needed


def _verified(pairs: DataFrame, texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of sets that really link, each compared once on the whole texts.

    ``chosen`` (own, text_key) says which text stands for a set.
    """

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, leading = None, np.zeros(0, np.uint64)
        for others, block in batches(source, "b_text"):
            found = []
            for a, text, other in zip(others["a"].to_pylist(), others["a_text"], shingle_sets(block)):
                if a != leader:
                    leader, leading = a, shingle_sets([text.as_py()])[0]
                found.append(similar(leading, other))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(found)) for c in (others["a"], others["b"])], ["a", "b"])

    named = pairs.select(F.explode(F.array("a", "b")).alias("own")).distinct()
    near = stored(_kept_texts(texts, stored(chosen.join(named, "own", "left_semi"), "named_sets")), "named_texts")
    members = pairs.join(near.select(F.col("own").alias("b"), F.col("text").alias("b_text")), "b")
    return members.join(near.select(F.col("own").alias("a"), F.col("text").alias("a_text")), "a") \
        .select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def _possible(size: str, place: str, other_size: str, other_place: str) -> Column:
    """Length and positional bounds: can sets with a shingle at these places be similar?"""
    a, b = F.col(size), F.col(other_size)
    return ((100 * F.least(a, b) >= PERCENT * F.greatest(a, b))
            & ((100 + PERCENT) * F.least(a - F.col(place), b - F.col(other_place)) >= PERCENT * (a + b)))


def _pairs(entries: DataFrame, others: DataFrame) -> DataFrame:
    """(a, b): each two sets of different groups that share a prefix shingle and may be similar, once."""
    others = others.select("shingle", *(F.col(c).alias(f"a_{c}") for c in ("own", "size", "place", "group")))
    return entries.join(others, "shingle").where(
        (F.col("group") != F.col("a_group")) & _possible("size", "place", "a_size", "a_place")) \
        .select(F.least("a_own", "own").alias("a"), F.greatest("a_own", "own").alias("b")).distinct()


def _grouped(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, size, group) of every row; rows without shingles (size 0) belong to no group."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    frequencies = _frequencies(texts)
    shared = _shared_shingles(texts, frequencies)
    rows = stored(_documents(texts, frequencies, shared), "shingles")
    for table in (frequencies, shared):  # nothing reads them any more
        table.destroy()
    sets = rows.where("size > 0 and size(shingles) > 0").dropDuplicates(["own"])
    entries = stored(sets.select(
        "own", "size", (F.size("shingles") / F.col("size")).alias("common"),
        F.explode(F.arrays_zip("shingles", "places")).alias("entry")).select(
        "own", "size", "common", F.col("entry.shingles").alias("shingle"), F.col("entry.places").alias("place")), "prefixes")
    # Read twice, so each set's text must not depend on the order in which rows arrive.
    chosen = stored(rows.where("size > 0 and size(shingles) > 0").groupBy("own").agg(F.min("text_key").alias("text_key")), "sets")
    open_entries = entries.withColumn("group", F.col("own")).withColumn("main", F.lit(None).cast("long"))
    compared, links = [], []

    def connect(pairs: DataFrame) -> DataFrame:
        """(node, component) after comparing those of the ``pairs`` that weren't compared before."""
        for before in compared:
            pairs = pairs.join(before, ["a", "b"], "left_anti")
        compared.append(stored(pairs, "pairs"))
        links.append(stored(_verified(compared[-1], texts, chosen), "links"))
        return stored(connected_components(reduce(DataFrame.unionByName, links)), "groups")

    leaders, last = 1, False
    while True:
        # The sets with the most shared shingles lead: nearest to the rest of their group, they connect most of it.
        leading = open_entries if last else open_entries.groupBy(
            "shingle", F.pmod(F.xxhash64("own"), F.lit(leaders)).alias("turn")).agg(F.max_by(
                F.struct("own", "size", "place", "group"), F.struct("common", "own")).alias("leader")).select("shingle", "leader.*")
        groups = connect(_pairs(open_entries.where("not group <=> main"), leading))
        if last:
            break
        # Connected sets need no further comparison. Of two sets in different groups, one at least is not in ``main``.
        grouped = stored(open_entries.select(*entries.columns).join(groups, F.col("own") == F.col("node"), "left").select(
            *entries.columns, F.coalesce("component", "own").alias("group")), "groups")
        unsettled = grouped.groupBy("shingle").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("sets"),
            F.max_by("group", "common").alias("main")).where("low != high").select("shingle", "sets", "main")
        open_entries = stored(grouped.join(unsettled, "shingle"), "unsettled")
        most, leaders = open_entries.agg(F.max("sets")).first()[0], leaders * MORE_LEADERS
        if most is None:
            break
        last = most <= leaders
    return rows.select("doc_id", "text_key", "own", "size").join(groups, rows["own"] == groups["node"], "left").select(
        "doc_id", "text_key", "size", F.coalesce("component", "own").alias("group"))


def link_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the near-duplicate group of every whole text.

    Two texts link when their sets of five-word shingles (A to Z without regard to case)
    have a Jaccard similarity of at least 0.8; ``component_id`` is the smallest doc_id
    reachable by links. A null or empty text has no shingles and links with nothing.
    There is one output row per input row; rows that repeat a doc_id are further
    documents of that id. ``docs`` needs a long ``doc_id`` and ``text``; others are ignored.
    """
    named = _grouped(docs)
    smallest = named.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    linked = named.where("size > 0").join(smallest, "group").select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id")
    return linked.unionByName(named.where("size = 0").select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of ``docs``, with all its columns: the one with the smallest doc_id.

    Rows count one by one, whether or not they share an id; of equal rows one stays.
    """
    row = spare_name(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), row_key().alias("key"))
    rows = stored(_grouped(docs.select(key.alias("doc_id"), "text")).select("group", "size", F.col("doc_id").alias("row")), "rows")
    linked = rows.where("size > 0")
    first = linked.groupBy("group").agg(F.min("row").alias("first"))
    extra = linked.join(first, "group").where("row.key != first.key").select(
        F.col("row.key").alias(row), F.lit(True).alias("extra")).distinct()
    # Equal rows share a key; one of them stays unless its text is an extra one.
    equal = rows.groupBy(F.col("row.key").alias(row)).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        row, F.lit(False).alias("extra"))
    concerned = stored(extra.unionByName(equal), "extra_rows")
    named, rest = named_rows(docs, concerned, row)
    return rest.unionByName(named.join(concerned.where("extra").select(row), row, "left_anti").dropDuplicates([row]).drop(row))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_documents(read_table(spark, base_dir, "documents"))
