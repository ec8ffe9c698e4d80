"""SentencePiece encoding and decoding of whole documents, giant ones in parallel.

Ordinary texts are encoded word by word with the library. A giant text is cut into
chunks at fixed positions. A piece may straddle a cut, so each chunk reports a max-plus
transfer matrix: for every piece that may reach into it and every piece that may leave
it, the best score in between. Folding one document's matrices, in order, settles the
piece at every cut; each chunk then traces its own pieces back, apart from the others.

Both kinds of model fit this form. A unigram model maximises the sum of piece scores. A
byte-pair model allows two neighbouring pieces only where encoding their joint text
gives these two again; exactly one chain of pieces satisfies that everywhere, and it is
the encoding the library's merges lead to.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from mailyard.llm.tables import read_table
from mailyard.llm.words import batches

CHUNK_CHARS = 1 << 16
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 200_000
SPACE = "▁"
NEVER = -np.inf
# A state at a cut: (piece before it, characters the piece reaches beyond it).
State = tuple[str, int]


class WordPieces:
    """Encodes texts word by word; each word's piece ids are remembered as int32 bytes."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. Pieces begin at most at one space, so single-spaced words stand alone."""
        words = [None if "  " in text or text[:1] == " " or text[-1:] == " " or not text
                 else text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        fresh = list(set().union(*filter(None, words)) - self.known.keys())
        for word, ids in zip(fresh, self.library.encode(fresh, num_threads=1)):
            self.known[word] = np.array(ids, np.int32).tobytes()
        return [np.array(self.library.encode(text), np.int32) if split is None else
                np.frombuffer(b"".join(map(self.known.__getitem__, split)), np.int32)
                for text, split in zip(texts, words)]


class Lattice:
    """All ways to cover a text with a model's pieces, and which of them count."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.unigram = spec.trainer_spec.model_type == spec.trainer_spec.UNIGRAM
        self.pieces = {p.piece: (i, p.score) for i, p in enumerate(spec.pieces) if p.type in (1, 4)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == 6}
        self.longest = max(map(len, self.pieces))
        self.unknown = min(score for _, score in self.pieces.values()) - 10.0
        spec.normalizer_spec.add_dummy_prefix = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.allowed: dict[tuple[str, str], bool] = {}

    def ids(self, piece: str) -> list[int]:
        return [self.pieces[piece][0]] if piece in self.pieces else [self.bytes[b] for b in piece.encode()]

    def score(self, piece: str) -> float:
        return self.pieces[piece][1] if piece in self.pieces else self.unknown

    def follows(self, before: str, piece: str) -> bool:
        """Whether a byte-pair model can put ``piece`` right after ``before``."""
        found = self.allowed.get((before, piece))
        if found is None:
            if len(self.allowed) >= REMEMBERED_PAIRS:
                self.allowed.clear()
            joint = self.library.encode((before + piece).replace(SPACE, " "))
            found = self.allowed[before, piece] = joint == self.ids(before) + self.ids(piece)
        return found

    def starting(self, text: str, at: int) -> Iterator[str]:
        """Pieces that match ``text`` from ``at``; a character without a piece stands for itself."""
        yield text[at]
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            if text[at:end] in self.pieces:
                yield text[at:end]

    def entries(self, text: str, cut: int) -> list[State]:
        """Every state in which a covering of ``text`` can pass ``cut``."""
        found = {("" if self.unigram else piece, at + len(piece) - cut)
                 for at in range(max(0, cut - self.longest), cut)
                 for piece in self.starting(text, at) if at + len(piece) >= cut}
        return sorted(found)

    def cover(self, text: str, start: int, stop: int, entries: list[State],
              trace: dict | None = None) -> dict[State, np.ndarray]:
        """Best scores from each entry state at ``start`` to each state passing ``stop``.

        ``trace``, for a single entry, gets the pieces up to each place still open at the end, as
        nested pairs (pieces before, piece). Places share them, and those of dead ends are let go.
        """
        waiting: dict[int, dict[str, np.ndarray]] = defaultdict(dict)
        for i, (piece, beyond) in enumerate(entries):
            line = np.full(len(entries), NEVER)
            line[i] = 0.0
            waiting[start + beyond][piece] = line
        for at in range(start, stop):
            reached = waiting.pop(at, None)
            if not reached:
                continue
            for piece in self.starting(text, at):
                end, name = at + len(piece), "" if self.unigram else piece
                gain = self.score(piece) if self.unigram else 0.0
                for before, line in reached.items():
                    if self.unigram or not before or self.follows(before, piece):
                        known = waiting[end].get(name)
                        if known is None or (line + gain > known).any():
                            if trace is not None:
                                trace[end, name] = (trace.get((at, before)), piece)
                            waiting[end][name] = line + gain if known is None else np.maximum(known, line + gain)
            if trace is not None:
                for before in reached:
                    trace.pop((at, before), None)
        return {(name, end - stop): line for end, names in waiting.items() for name, line in names.items()}


def chunk_rows(key: int, text: str, lattice: Lattice, size: int) -> Iterator[dict]:
    """The chunks of one text, each with the characters around it that pieces can reach."""
    whole = SPACE + text.replace(" ", SPACE)
    for part, at in enumerate(range(0, len(whole), size)):
        low = max(0, at - lattice.longest)
        stop = min(at + size, len(whole))
        yield {"key": key, "part": part, "begin": at - low, "stop": stop - low,
               "text": whole[low:stop + lattice.longest]}


def chunk_entries(lattice: Lattice, row: dict) -> list[State]:
    return lattice.entries(row["text"], row["begin"]) if row["part"] else [("", 0)]


def transfer(lattice: Lattice, row: dict) -> dict:
    """The chunk's transfer matrix, as one list each of entries, exits and scores."""
    entries = chunk_entries(lattice, row)
    exits = lattice.cover(row["text"], row["begin"], row["stop"], entries)
    pairs = [(i, state, float(line[i])) for state, line in exits.items()
             for i in np.flatnonzero(line > NEVER)]
    return {"key": row["key"], "part": row["part"],
            "from_piece": [entries[i][0] for i, _, _ in pairs], "from_beyond": [entries[i][1] for i, _, _ in pairs],
            "to_piece": [s[0] for _, s, _ in pairs], "to_beyond": [s[1] for _, s, _ in pairs],
            "score": [v for _, _, v in pairs]}


def settle_cuts(matrices: pd.DataFrame) -> pd.DataFrame:
    """Fold one text's matrices in order, then walk back to each chunk's entry and exit state."""
    matrices = matrices.sort_values("part")
    best: dict[State, float] = {("", 0): 0.0}
    steps: list[dict[State, State]] = []
    for row in matrices.itertuples():
        following: dict[State, float] = {}
        came: dict[State, State] = {}
        for a, b, c, d, score in zip(row.from_piece, row.from_beyond, row.to_piece, row.to_beyond, row.score):
            total = best.get((a, b), NEVER) + score
            if total > following.get((c, d), NEVER):
                following[c, d], came[c, d] = total, (a, b)
        best = following
        steps.append(came)
    state = max((s for s in best if s[1] == 0), key=best.get)
    chosen = []
    for came in reversed(steps):
        chosen.append((came[state], state))
        state = came[state]
    chosen.reverse()
    return pd.DataFrame({
        "key": matrices["key"], "part": matrices["part"],
        "in_piece": [a[0] for a, _ in chosen], "in_beyond": [a[1] for a, _ in chosen],
        "out_piece": [b[0] for _, b in chosen], "out_beyond": [b[1] for _, b in chosen]})


def trace_back(lattice: Lattice, row: dict) -> list[int]:
    """Ids of the pieces that begin in a chunk, given its settled entry and exit state."""
    entry, trace = (row["in_piece"], row["in_beyond"]), {}
    lattice.cover(row["text"], row["begin"], row["stop"], [entry], trace)
    pieces, found = trace.get((row["stop"] + row["out_beyond"], row["out_piece"])), []
    while pieces:
        pieces, piece = pieces
        found.append(piece)
    return [i for piece in reversed(found) for i in lattice.ids(piece)]


def _encode_giants(giants: DataFrame, model, chunk_chars: int) -> DataFrame:
    """(key, pieces) of each distinct giant text; every chunk is worked on by itself."""

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None
        for others, texts in batches(source):
            lattice = lattice or Lattice(model.value)
            for key, text in zip(others["key"].to_pylist(), texts):
                for row in chunk_rows(key, text.decode(), lattice, chunk_chars):
                    yield pa.RecordBatch.from_pylist([row])

    def matrices(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None  # many tasks have no rows and need none
        for batch in source:
            lattice = lattice or Lattice(model.value)
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([transfer(lattice, row)], schema=pa.schema([
                    ("key", pa.int64()), ("part", pa.int64()), ("from_piece", pa.list_(pa.string())),
                    ("from_beyond", pa.list_(pa.int64())), ("to_piece", pa.list_(pa.string())),
                    ("to_beyond", pa.list_(pa.int64())), ("score", pa.list_(pa.float64()))]))

    def trace(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None  # many tasks have no rows and need none
        for batch in source:
            lattice = lattice or Lattice(model.value)
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["key"]]), pa.array([row["part"]]),
                     pa.array([trace_back(lattice, row)], pa.list_(pa.int32()))], ["key", "part", "pieces"])

    # Chunks are small but slow to work on. With a stated number of partitions, adaptive
    # execution doesn't merge them into a few tasks by their size.
    partitions = int(giants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = giants.dropDuplicates(["key"]).mapInArrow(
        cut, "key long, part long, begin long, stop long, text string").repartition(partitions, "key", "part")
    settled = chunks.mapInArrow(
        matrices, "key long, part long, from_piece array<string>, from_beyond array<long>, "
                  "to_piece array<string>, to_beyond array<long>, score array<double>") \
        .groupBy("key").applyInPandas(settle_cuts, "key long, part long, in_piece string, in_beyond long, "
                                                   "out_piece string, out_beyond long")
    traced = chunks.join(settled, ["key", "part"]).mapInArrow(trace, "key long, part long, pieces array<int>")
    return traced.groupBy("key").agg(F.expr(
        "flatten(transform(array_sort(collect_list(struct(part, pieces))), x -> x.pieces))").alias("pieces"))


def encode_pieces(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(doc_id, text, pieces): the model's piece ids of every whole text, one row per input row.

    A null or empty text has no pieces. Texts of more than ``chunk_chars`` characters are
    encoded chunk by chunk, in parallel, with the same result. ``docs`` needs ``doc_id``
    and ``text``; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordPieces(model.value)
        for others, texts in batches(source):
            ids = words.ids([(text or b"").decode() for text in texts])
            values = pa.array(np.concatenate(ids))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [others["doc_id"], pa.array([t and t.decode() for t in texts], pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "text", "pieces"])

    size = F.coalesce(F.length("text"), F.lit(0))
    ordinary = docs.where(size <= chunk_chars).select("doc_id", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(encode, f"doc_id {kind}, text string, pieces array<int>")
    giants = docs.where(size > chunk_chars).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    encoded = _encode_giants(giants.select("key", F.col("text").cast("binary").alias("text")), model, chunk_chars)
    return ordinary.unionByName(giants.join(encoded, "key").select("doc_id", "text", "pieces"))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text its column ``pieces`` stands for; other columns stay."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(pieces: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for series in pieces:
            yield pd.Series([library.decode(ids.tolist()) for ids in series], dtype=object)

    return encoded.withColumn("decoded", decode("pieces"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document in digest form, and whether decoding gives its text back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, base_dir, "documents"), model_file)
    return decode_pieces(encoded, model_file).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"),
        F.sha2(F.array_join("pieces", ",").cast("binary"), 256).alias("pieces_sha256"),
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))
