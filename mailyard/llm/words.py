"""Words and word n-grams of many texts at once, as numpy arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes. A translation table of 256 bytes says which bytes
separate words (they map to a space) and lower-cases A to Z where wanted, so a word is
the same here as a match of the equivalent regular expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
_LOWER = bytes(range(256)).lower()
# Words are runs of anything but ASCII white space.
SPACED = bytes(32 if b in WHITE_SPACE else b for b in range(256))
SPACED_LOWER = bytes(32 if b in WHITE_SPACE else _LOWER[b] for b in range(256))
# Words are runs of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC_LOWER = bytes(
    _LOWER[b] if b >= 128 or bytes([b]).isalnum() else 32 for b in range(256))

# Texts are hashed in pieces of about this many bytes, which bounds the temporary arrays.
BLOCK_BYTES = 1 << 18

_random = np.random.default_rng(20240501)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[32] = 0
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` powers, modulo 2**64, of the hash's base and of its inverse."""
    tables = []
    for base in (_BASE, _INVERSE_BASE):
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        tables.append(np.cumprod(factors))
    return tables[0], tables[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any bits of the result can pick a bucket."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


@dataclass
class Words:
    """The words of several texts, one after the other.

    ``hashes``, ``starts`` and ``ends`` have one entry per word (byte positions in
    ``data``); text ``i`` owns the words ``offsets[i]`` up to ``offsets[i + 1]`` and its
    bytes begin at ``origins[i]``.
    """

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, whole): the n-gram hash starting at each word, and which lie in one text."""
        count = len(self.hashes)
        sums = np.zeros(count, np.uint64)
        for k in range(min(n, count)):
            sums[: count - k] += self.hashes[k:] * np.uint64(pow(_BASE, k, 1 << 64))
        left = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(count)
        return mix(sums), left >= n


def split_words(texts: Sequence[bytes | None], table: bytes) -> Words:
    """Split ``texts`` into words by ``table``; a null text has none."""
    texts = [t or b"" for t in texts]
    data = b" ".join(texts)
    origins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    plain = np.frombuffer(data.translate(table), np.uint8)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(plain):
        stop = min(at + BLOCK_BYTES, len(plain))
        while stop < len(plain):  # end at a separator, so that no word is cut
            gaps = np.flatnonzero(plain[stop:stop + BLOCK_BYTES] == 32)
            if len(gaps):
                stop += int(gaps[0])
                break
            stop = min(stop + BLOCK_BYTES, len(plain))
        block = plain[at:stop]
        inside = np.zeros(len(block) + 2, bool)
        np.not_equal(block, 32, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        if len(first):
            powers, inverse = _powers(1 << max(len(block), BLOCK_BYTES).bit_length())
            # A word's hash is the sum of its bytes' values times powers of the base, counted
            # from its first byte: differences of one running sum give all of them.
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(np.take(_BYTE_VALUES, block) * powers[:len(block)], out=sums[1:])
            hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
            starts.append(first + at)
            ends.append(last + at)
        at = stop
    begin = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(data, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), begin,
                 np.concatenate(ends) if ends else np.zeros(0, np.int64),
                 np.searchsorted(begin, origins), origins)


def slices(sizes: Sequence[int], limit: int = 8 * BLOCK_BYTES) -> Iterator[slice]:
    """Cut texts of ``sizes`` bytes into runs of about ``limit`` bytes; a longer text stands alone."""
    first, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield slice(first, i)
            first, held = i, 0
        held += size + 1
    if held:
        yield slice(first, len(sizes))


def batches(source: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[dict, list]]:
    """(other columns, texts) of each small run of rows, for functions given to ``mapInArrow``.

    Only one run's texts are Python objects at a time.
    """
    for batch in source:
        column = batch.column(text)
        others = [n for n in batch.schema.names if n != text]
        for part in slices(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
            size = part.stop - part.start
            yield {n: batch.column(n).slice(part.start, size) for n in others}, column.slice(part.start, size).to_pylist()
