"""Quality scores by the votes of labelled neighbours in a latent semantic space.

A text becomes counts of three kinds of terms: byte 3-grams, the make-up of its words (which classes of characters they
mix, and whether a word repeats the one before it), and bounds on its length.  Logarithms weighted by rarity, brought to equal
length per kind, go through the leading singular vectors of a labelled sample.  The labelled vectors are broadcast, every
document is compared with all of them, and its nearest ones vote with their cosines as weights.

The sample is bounded, so the classifier, the broadcast and the work per document don't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.tables import read
from eventledger.llm.text_arrays import IS_SPACE, Words, buffers, map_texts

#: The most labelled documents that are learned from; each sends its term counts, 2 bytes per term, to the driver.
LABELLED_DOCUMENTS = 4000
DIMENSIONS = 64
NEIGHBOURS = 15
#: A neighbour's vote weighs its cosine to this power.
SHARPNESS = 4
#: Share of the good documents' votes from which a document counts as good.
LEAST_SCORE = 0.3

GRAM = 3
GRAM_TERMS = 4096
#: Classes of bytes that a word may mix.
CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!",
    b"#*$%&@~^=+",
    b"|<>[]{}\\/_`",
    bytes(range(128, 256)),
]
AGAIN = 1 << len(CLASSES)
SHAPE_TERMS = 2 * AGAIN
LENGTH_TERMS = 48
KINDS = [(0, GRAM_TERMS), (GRAM_TERMS, GRAM_TERMS + SHAPE_TERMS), (GRAM_TERMS + SHAPE_TERMS, GRAM_TERMS + SHAPE_TERMS + LENGTH_TERMS)]
KIND_WEIGHTS = [1.0, 1.0, 0.25]
TERMS = KINDS[-1][1]

_ROWS_AT_ONCE = 512
_CLASS_OF = np.zeros(256, np.uint16)
for _bit, _members in enumerate(CLASSES):
    _CLASS_OF[list(_members)] = 1 << _bit


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Logarithms of the term counts, a row per text, in blocks of rows."""
    for start in range(0, len(texts), _ROWS_AT_ONCE):
        part = texts.slice(start, _ROWS_AT_ONCE)
        data, offsets = buffers(part)
        data = np.where(IS_SPACE[data], np.uint8(32), data).astype(np.uint32)
        size = max(0, len(data) - GRAM + 1)
        gram = np.zeros(size, np.uint32)
        for k in range(GRAM):
            gram = (gram << np.uint32(8)) | data[k : k + size]
        row = np.repeat(np.arange(len(part)), np.diff(offsets))
        cell = row[:size] * TERMS + ((gram * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
        cells = [cell[row[:size] == row[GRAM - 1 :]]] if size else []

        words = Words(part)
        if len(words.start):
            shape = np.bitwise_or.reduceat(_CLASS_OF[words.data], words.start).astype(np.int64)
            hashes = words.hashes()
            again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])))
            cells.append(words.doc * TERMS + KINDS[1][0] + shape + AGAIN * again)
        counts = np.bincount(np.concatenate([np.zeros(0, np.int64), *cells]), minlength=len(part) * TERMS).reshape(-1, TERMS)
        counts[:, slice(*KINDS[2])] = words.count[:, None] < 2.0 ** np.arange(LENGTH_TERMS)  # so short texts resemble shorter ones
        yield np.log1p(counts.astype(np.float32))


class Voters:
    """Labelled documents as latent vectors, and the way there for other texts."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS):
        self.labels = np.asarray(labels, np.float32)
        self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32)
        weighted = self._weighted(counts)
        self.axes = leading_axes(weighted, dimensions)
        self.vectors = self._latent(weighted)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        weighted = counts * self.rarity
        for (start, stop), weight in zip(KINDS, KIND_WEIGHTS):
            size = np.linalg.norm(weighted[:, start:stop], axis=1, keepdims=True)
            weighted[:, start:stop] *= weight / np.maximum(size, 1e-9)
        return weighted

    def _latent(self, weighted: np.ndarray) -> np.ndarray:
        latent = weighted @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Share of the neighbours' votes that say 1; that of all labels for a text like no other, 0.5 without labels."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = [np.zeros(0)]
        for counts in term_counts(texts):
            cosine = self._latent(self._weighted(counts)) @ self.vectors.T
            many = min(NEIGHBOURS, len(self.labels))
            near = np.argpartition(-cosine, many - 1, axis=1)[:, :many]
            vote = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) ** SHARPNESS
            total = vote.sum(1)
            share = (vote * self.labels[near]).sum(1) / np.maximum(total, 1e-30)
            scores.append(np.clip(np.where(total > 1e-30, share, self.labels.mean()), 0, 1))
        return np.concatenate(scores)


def leading_axes(matrix: np.ndarray, dimensions: int, rounds: int = 4) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration from a fixed random start."""
    many = min(dimensions, *matrix.shape)
    axes = np.random.default_rng(7).normal(size=(matrix.shape[1], many + 8)).astype(np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(matrix.T @ (matrix @ axes))
    _, _, turn = np.linalg.svd(matrix @ axes, full_matrices=False)
    return (axes @ turn.T)[:, :many]


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> Voters:
    """Learn from at most ``most`` labelled documents that are not held out, drawn by a hash of their ids.

    Rows with a null label or id are left out, null texts are empty ones.  Of repeated labels each has its vote.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    chosen = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def packed(texts: pa.Array) -> dict[str, pa.Array]:
        return {"counts": pa.array([row.astype(np.float16).tobytes() for block in term_counts(texts) for row in block], pa.binary())}

    rows = map_texts(chosen, "text", packed, "counts binary", keep=["doc_id", "quality"]).toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    return Voters(counts, rows.column("quality").to_numpy())


def score_quality(documents: DataFrame, voters: Voters, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to every document.

    A null text counts as empty; its neighbours are the shortest labelled documents.  Repeated rows get
    scores that are equal but for rounding, an empty table stays empty, and input columns named like a result are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(voters)
    kept = [c for c in (documents.columns if keep is None else keep) if c != "predicted"]
    scored = map_texts(documents, text, lambda texts: {"score": shared.value.score(texts)}, "score double", kept)
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def document_quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, voted by its labelled neighbours, to keep good training text."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, fit(documents, read(spark, folder, "labels")), keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
