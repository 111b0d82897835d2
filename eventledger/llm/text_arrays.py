"""Array views of text batches: byte offsets, words, lines and their hashes, without a Python object per word.

``map_texts`` runs a function over the texts of a DataFrame in slices of a few megabytes, so memory follows
the longest single text and not the Arrow batch.  The other helpers turn one slice into numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20
SPACES = b" \t\n\x0b\x0c\r"

_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def map_texts(
    df: DataFrame, text: str, compute: Callable[[pa.Array], dict[str, object]], schema: str, keep: list[str] | None = None
) -> DataFrame:
    """Add the columns of ``schema`` that ``compute`` derives from the ``text`` column.

    ``compute`` gets a slice of non-null texts (null reads as empty) and returns an array per new column.
    ``keep`` lists the input columns to carry (all by default); one named like a new column is replaced.
    """
    new = T._parse_datatype_string(schema)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    out = T.StructType([source.schema[c] for c in kept] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(kept)):
                made = compute(part.column(len(kept)))
                arrays = [made[n] if isinstance(made[n], pa.Array) else pa.array(made[n]) for n in new.names]
                yield pa.RecordBatch.from_arrays(part.columns[: len(kept)] + arrays, names=out.names)

    return source.mapInArrow(run, out)


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes, at least one row each."""
    _, offsets = buffers(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts as one array, and the n + 1 offsets of the texts in it."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = byte_set(SPACES)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up, down = (np.full(size, b, np.uint64) for b in (_BASE, _BASE_INVERSE))
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``; equal strings have equal hashes wherever they stand."""
    up, down = _powers(1 << max(22, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """Words of a slice of texts: maximal runs of bytes in ``word_bytes`` (by default all but ASCII white space).

    ``start`` and ``end`` are byte positions, ``doc`` the row of each word, ``first`` the n + 1 offsets of
    the rows' words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, word_bytes: np.ndarray = ~IS_SPACE):
        data, self.offsets = buffers(texts)
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = word_bytes[self.data]
        cut = np.zeros(len(data) + 1, bool)
        cut[self.offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.inside = inside[1:-1]
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.count)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one text."""
        size = max(0, len(hashes) - n + 1)
        at = np.flatnonzero(self.doc[:size] == self.doc[n - 1 :]) if size else np.zeros(0, np.int64)
        total = np.zeros(size, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + hashes[k : k + size]
        return at, mix(total[at])


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` in each range of ``offsets``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur at least twice, and which of them repeat an earlier one."""
    every, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys) < 2:
        return every, later
    bits = max(10, len(keys).bit_length() + 2)
    slot = (keys >> np.uint64(64 - bits)).astype(np.int64)
    order = np.arange(len(keys), dtype=np.int32)
    last = np.zeros(1 << bits, np.int32)
    last[slot] = order
    shared = np.zeros(1 << bits, bool)
    shared[slot[last[slot] != order]] = True
    maybe = np.flatnonzero(shared[slot])  # all repeats, and a few keys that merely share a slot
    by = maybe[np.argsort(keys[maybe], kind="stable")]
    same = keys[by[1:]] == keys[by[:-1]]
    later[by[1:][same]] = True
    every[by[:-1][same]] = True
    return every | later, later


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each position inside at least one ``[start, end)``."""
    change = np.bincount(starts, minlength=length + 1)[: length + 1] - np.bincount(ends, minlength=length + 1)[: length + 1]
    return np.cumsum(change)[:length] > 0
