"""Compression of embeddings: each vector becomes a few small codebook indexes (product quantisation).

Vectors are turned into integers and cut into equal parts; each part position has a codebook that k-means rounds over
all vectors refine.  All arithmetic is on integers, so the result does not depend on how the rows are spread.

The nearest entry is found through a geometric near-neighbour access tree over the entries of a codebook.  A node's
split entries store the range of their distances to the entries below every other split.  A query's distances to the
splits then rule out whole subtrees: only those whose every entry must be strictly further away than the best one so
far, with ranges rounded outwards, so that ties always reach the comparison of integers.

A round moves one row per part position, entry and task to a sum of at most ``PARTS * ENTRIES`` rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.tables import read, stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Integer components reach so far at most; squared distances of whole vectors then fit 64 bits.
LARGEST = 1 << 26
#: Labels with more than this share of the rows are joined by broadcast, so there are fewer than 1 / HOT_SHARE of them.
HOT_SHARE = 0.001

_SPLITS = 4
_ROWS_AT_ONCE = 16_384


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` to the vector ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def _root(x: np.ndarray | int) -> np.ndarray:
    """Square root, to the nearest integer or its neighbour."""
    return np.sqrt(np.asarray(x, np.float64)).astype(np.int64)


class Node:
    """A few split entries, and below each of them the entries that are nearest to it."""

    def __init__(self, entries: np.ndarray, members: np.ndarray):
        self.splits = self._spread(entries, members)
        rest = np.setdiff1d(members, self.splits)
        self.below: list[Node] = []
        self.low = self.high = np.zeros((len(self.splits), 0), np.int64)
        if not len(rest):
            return
        far = np.stack([squared(entries[rest], entries[s]) for s in self.splits])
        owner = far.argmin(0)
        groups = [owner == g for g in np.unique(owner)]
        self.below = [Node(entries, rest[g]) for g in groups]
        self.low = np.stack([_root(far[:, g].min(1)) - 1 for g in groups], 1)
        self.high = np.stack([_root(far[:, g].max(1)) + 1 for g in groups], 1)

    @staticmethod
    def _spread(entries: np.ndarray, members: np.ndarray) -> np.ndarray:
        """The first member, and each time the one furthest from those chosen."""
        chosen = [int(members[0])]
        near = squared(entries[members], entries[chosen[0]])
        while len(chosen) < min(_SPLITS, len(members)):
            near[np.isin(members, chosen)] = -1
            chosen.append(int(members[near.argmax()]))
            near = np.minimum(near, squared(entries[members], entries[chosen[-1]]))
        return np.array(chosen)

    def search(self, entries: np.ndarray, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
        """Better ``best`` (squared distance) and ``index`` of the given rows by the entries of this subtree."""
        asked = queries[rows]
        far = np.stack([squared(asked, entries[s]) for s in self.splits])
        for split, distance in zip(self.splits, far):
            closer = (distance < best[rows]) | ((distance == best[rows]) & (split < index[rows]))
            best[rows[closer]], index[rows[closer]] = distance[closer], split
        root = _root(far)
        for g, node in enumerate(self.below):
            # No entry below can be nearer than the gap between a query's distance and the stored range.
            gap = np.maximum(self.low[:, g, None] - (root + 1), (root - 1) - self.high[:, g, None]).max(0)
            open_rows = (gap <= 0) | (gap * gap <= best[rows])
            if open_rows.any():
                node.search(entries, queries, rows[open_rows], best, index)


class Codebook:
    """The entries of one part position, in their order, and the tree over them."""

    def __init__(self, entries: np.ndarray):
        self.entries = np.asarray(entries, np.int64)
        self.tree = Node(self.entries, np.arange(len(self.entries)))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, the lowest of equally near ones, and the squared distance."""
        best = np.full(len(parts), np.iinfo(np.int64).max)
        index = np.full(len(parts), len(self.entries))
        self.tree.search(self.entries, parts, np.arange(len(parts)), best, index)
        return index, best


def whole_numbers(vectors: pa.Array, length: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and those as integers ``floor(scale * x)``."""
    usable = np.asarray(vectors.is_valid()) & (np.asarray(vectors.value_lengths().fill_null(0)) == length)
    flat = vectors.filter(pa.array(usable)).flatten()
    values = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, length)
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(values * scale)
        sound = (np.abs(values) <= LARGEST).all(1)
    usable[np.flatnonzero(usable)[~sound]] = False
    return usable, values[sound].astype(np.int64)


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor holds null or non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / SCALE))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound)


def first_entries(vectors: DataFrame, key: str, vector: str, parts: int, entries: int) -> np.ndarray | None:
    """The codebooks to start from: the vectors of the smallest keys, as an array of part, entry and component."""
    first = usable_vectors(vectors, vector).select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).toArrow()
    if not first.num_rows:
        return None
    chosen = first.column(1).combine_chunks()
    length = len(chosen[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    _, numbers = whole_numbers(chosen, length)
    return numbers.reshape(len(numbers), parts, -1).transpose(1, 0, 2)


def _cut(batch: pa.RecordBatch, column: int, books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
        part = batch.slice(start, _ROWS_AT_ONCE)
        usable, numbers = whole_numbers(part.column(column), books.shape[0] * books.shape[2])
        yield part.filter(pa.array(usable)), numbers.reshape(len(numbers), *books.shape[::2])


def refine(vectors: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """One k-means round: every entry becomes the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, entries, width = books.shape
    shared = vectors.sparkSession.sparkContext.broadcast([Codebook(b) for b in books])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            for _, numbers in _cut(batch, 0, books):
                for p, book in enumerate(shared.value):
                    cell = p * entries + book.nearest(numbers[:, p])[0]
                    np.add.at(total, cell, numbers[:, p])
                    count += np.bincount(cell, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), *(pa.array(total[used, k]) for k in range(width))], names=names)

    names = ["cell", "many", *(f"s{k}" for k in range(width))]
    partial = vectors.select(vector).mapInArrow(sums, ", ".join(f"{n} long" for n in names))
    # A cell's sum may pass 64 bits on very large tables; decimals don't.
    exact = [F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names[1:]]
    new = books.copy()
    for row in partial.groupBy("cell").agg(*exact).collect():  # at most parts * entries rows
        new[divmod(row["cell"], entries)] = [int(row[n]) // int(row["many"]) for n in names[2:]]
    shared.unpersist()
    return new


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components, by part, entry and position within the part."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def fit_codebooks(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray | None:
    """Codebooks fitted to all usable vectors, as an array of part, entry and component; None if there is no such vector.

    They start as the parts of the vectors with the smallest keys (of repeated keys, the smaller vector first; null keys
    last).  The first of these gives the vectors' length; vectors of another length are left out.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds one byte per part: 1 to 256 entries")
    books = first_entries(vectors, key, vector, parts, entries)
    for _ in range(rounds if books is not None else 0):
        books = refine(vectors, vector, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray | None, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """Replace the vector by ``code`` (two hex digits per part) and ``error`` (squared distance in integer units).

    Rows whose vector is null, of another length than the codebooks' or holds null, non-finite or very large components
    (above ``LARGEST / SCALE``) are left out.  Repeated rows are coded alike, an empty table stays empty, and input
    columns named like a result are replaced.
    """
    kept = [c for c in (vectors.columns if keep is None else keep) if c not in (vector, "code", "error")]
    source = vectors.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{vector}`").alias("_vector"))
    schema = source.drop("_vector").schema.add("code", "string").add("error", "long")
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast([Codebook(b) for b in books])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, numbers in _cut(batch, len(kept), books):
                found = [book.nearest(numbers[:, p]) for p, book in enumerate(shared.value)]
                digits = np.stack([index for index, _ in found], 1).astype(np.uint8).tobytes().hex()
                wide = 2 * len(books)
                codes = pa.array([digits[i : i + wide] for i in range(0, len(digits), wide)], pa.string())
                errors = pa.array(np.sum([error for _, error in found], 0, np.int64), pa.int64())
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], codes, errors], names=schema.names)

    return source.mapInArrow(run, schema)


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows of the same label; null is a label like any other.

    ``coded`` is read several times and should be a stored table.  A label that many rows share would land in one task
    of a join, so the sums of such labels are broadcast, of which there are fewer than ``1 / HOT_SHARE``.
    """
    sums = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"), F.count("*").alias("_many"))
    sums = stored(sums, "label-errors")
    least = HOT_SHARE * (sums.agg(F.sum("_many")).first()[0] or 0)
    hot, rest = (sums.where(x).drop("_many") for x in (F.col("_many") > least, F.col("_many") <= least))
    same = F.col(label).eqNullSafe(F.col("_label"))
    often = coded.join(F.broadcast(hot), same).drop("_label")
    rare = coded.join(F.broadcast(hot), same, "left_anti").join(rest, same).drop("_label")
    return often.unionByName(rare)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as eight codebook indexes, with its error and that of its label, to store vectors in 8 bytes."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    coded = stored(encode_vectors(vectors, books), "vector-codes")
    digest = F.lit(None if books is None else books_digest(books)).cast("string")
    return with_label_error(coded).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
