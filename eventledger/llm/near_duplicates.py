"""Near-duplicate documents by SetSketch registers, joint likelihood estimates and exact verification.

Each document's word shingles give registers: exponentially spaced, truncated minima, equal in two documents about as
often as their sets overlap.  Bands of registers bring likely pairs into a bucket.  No bucket is expanded into all its
pairs: neighbours in a bucket are compared first, linked documents are merged, and only documents that a bucket holds
outside its main component are compared with the rest of it.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventledger.llm.components import connected_components
from eventledger.llm.tables import read, stored
from eventledger.llm.text_arrays import Words, map_texts, mix, repeated

REGISTERS = 256
#: Spacing of the register values, rate of the exponential draws, and largest value.
SPACING, RATE, TOP = 1.001, 20.0, 65_535
#: Largest share of pairs at the limit that may share no band.
MOST_MISSED = 1e-4
#: Pairs whose estimate lies more than so many standard errors below the limit are not verified.
MARGIN = 3.0
#: Likeliest partners of each document that are verified before components are formed.
NEAREST = 3

_FACTORS = np.random.default_rng(23).integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)
#: Documents outside a bucket's main component that one task compares with the bucket at a time.
BLOCK = 2048


def band_rows(similarity: float) -> int:
    """Most registers a band can have for pairs of that similarity to be missed rarely enough."""
    missed = {n: (1 - similarity**n) ** (REGISTERS // n) for n in range(1, REGISTERS + 1)}
    return max((n for n in missed if missed[n] <= MOST_MISSED), default=1) if similarity < 1 else REGISTERS


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's distinct shingles of ``width`` words, and the n + 1 offsets of the texts in them.

    A text of fewer words is one shingle; one without words has none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    at, keys = words.windows(hashes, width)
    doc = words.doc[at]
    short = np.flatnonzero((words.count > 0) & (words.count < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = words.count[short] > k
            whole[has] = mix(whole[has] + hashes[words.first[short[has]] + k] + np.uint64(1))
        doc, keys = np.concatenate([doc, short]), np.concatenate([keys, whole])
        order = np.argsort(doc, kind="stable")
        doc, keys = doc[order], keys[order]
    new = ~repeated(mix(keys + mix(doc.astype(np.uint64))))[1]
    return keys[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def set_sketches(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of registers per set; the empty set has zeros.  The register of a union is the larger of the two."""
    full = np.flatnonzero(np.diff(first))
    least = np.zeros((len(first) - 1, REGISTERS))
    for i, factor in enumerate(_FACTORS if len(full) else ()):
        least[full, i] = np.minimum.reduceat(keys * factor, first[full])
    draws = -np.log1p(-np.minimum((least + 1) / 2**64, 1 - 1e-16)) / RATE
    out = np.clip(np.floor(1 - np.log(draws) / math.log(SPACING)), 0, TOP).astype(np.uint16)
    out[np.diff(first) == 0] = 0
    return out


def estimate_similarity(one: np.ndarray, two: np.ndarray, size_one: np.ndarray, size_two: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each pair of register rows that is likeliest for their set sizes."""
    above, below = (one > two).sum(1), (one < two).sum(1)
    same = one.shape[1] - above - below
    u = size_one / (size_one + size_two)
    v = 1 - u
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)

    def share(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / math.log(SPACING)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = share(u - v * j), share(v - u * j)
        return above * np.log(p + 1e-12) + below * np.log(q + 1e-12) + same * np.log(np.maximum(1 - p - q, 1e-12))

    for _ in range(30):  # the likelihood has one peak
        a, b = low + (high - low) / 3, high - (high - low) / 3
        right = likelihood(a) < likelihood(b)
        low, high = np.where(right, a, low), np.where(right, high, b)
    return (low + high) / 2


def sketch_documents(documents: DataFrame, width: int, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``registers`` and a 128-bit key (``set_a``, ``set_b``) that equal sets share."""

    def sketch(texts: pa.Array) -> dict[str, object]:
        keys, first = shingle_sets(texts, width)
        total = [np.concatenate(([0], np.cumsum(mix(keys ^ np.uint64(salt)))))[first].astype(np.uint64) for salt in (5, 7)]
        rows = set_sketches(keys, first)
        return {
            "n_shingles": np.diff(first),
            "set_a": np.diff(total[0]).view(np.int64),
            "set_b": np.diff(total[1]).view(np.int64),
            "registers": pa.array([r.tobytes() for r in rows], pa.binary()),
        }

    return map_texts(documents, text, sketch, "n_shingles long, set_a long, set_b long, registers binary", ["doc_id"])


def band_keys(sketches: DataFrame, width: int) -> DataFrame:
    """``bucket`` and ``doc_id``: a row per band of ``width`` of each document's registers."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _bands(_matrix(batch.column(1)), width)
            doc = np.repeat(np.arange(len(keys)), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), batch.column(0).take(pa.array(doc))], names=["bucket", "doc_id"])

    return sketches.select("doc_id", "registers").mapInArrow(deal, "bucket long, doc_id long")


def _bands(rows: np.ndarray, width: int) -> np.ndarray:
    """A hash of each band of ``width`` registers, one row per document; registers that fill no band are left over."""
    bands = REGISTERS // width
    keys = np.full((len(rows), bands), np.arange(bands), np.uint64)
    for k in range(width):
        keys = mix(keys + rows[:, k : bands * width : width].astype(np.uint64))
    return keys


def _matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(len(registers), REGISTERS)


def neighbour_pairs(buckets: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` that stand next to each other in some bucket.

    Buckets are sorted over all partitions, so a large one is spread over several; pairs lost where partitions meet are
    found later, with the documents outside a bucket's main component.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, doc = (batch.column(i).to_numpy() for i in (0, 1))
            if last is not None:
                bucket, doc = np.append(last[0], bucket), np.append(last[1], doc)
            last = bucket[-1], doc[-1]
            same = bucket[1:] == bucket[:-1]
            one, two = doc[1:][same], doc[:-1][same]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], names=["a", "b"])

    salted = buckets.select("bucket", "doc_id", F.xxhash64("doc_id", "bucket").alias("_place"))
    ranges = salted.repartitionByRange("bucket", "_place").sortWithinPartitions("bucket", "_place")
    return ranges.select("bucket", "doc_id").mapInArrow(pair, "a long, b long").where("a < b").distinct()


def likely_pairs(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose estimated similarity comes near the limit, with the ``estimate``."""
    least = similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / REGISTERS)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(i).to_numpy() for i in (3, 5)]
            value = estimate_similarity(_matrix(batch.column(2)), _matrix(batch.column(4)), *sizes)
            keep = pa.array(value >= least)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep), pa.array(value).filter(keep)], names=["a", "b", "estimate"])

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("registers").alias(f"_{name}"), F.col("n_shingles").alias(f"_n{name}"))

    joined = pairs.join(side("a"), "a").join(side("b"), "b").where(F.least("_na", "_nb") >= similarity * F.greatest("_na", "_nb") - 1e-6)
    return joined.select("a", "b", "_a", "_na", "_b", "_nb").mapInArrow(estimate, "a long, b long, estimate double")


def confirmed_links(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                (one, first), (two, second) = (shingle_sets(part.column(i), width) for i in (2, 3))
                pair = np.concatenate([np.repeat(np.arange(part.num_rows), np.diff(x)) for x in (first, second)])
                later = repeated(mix(np.concatenate([one, two]) + mix(pair.astype(np.uint64))))[1]
                common = np.bincount(pair[later], minlength=part.num_rows)
                union = np.diff(first) + np.diff(second) - common
                keep = pa.array(100 * common >= percent * union)
                yield pa.RecordBatch.from_arrays([part.column(0).filter(keep), part.column(1).filter(keep)], names=["a", "b"])

    one, two = (texts.select(F.col("doc_id").alias(n), F.col("text").alias(f"_{n}")) for n in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "_a", "_b").mapInArrow(confirm, "a long, b long")


def _marks(sketches: DataFrame, width: int) -> DataFrame:
    """``doc_id`` with a short form of its registers: the band hashes in 32 bits, and four bits of every register."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1))
            low = (mix(rows.astype(np.uint64)) & np.uint64(15)).reshape(len(rows), REGISTERS // 16, 16)
            bits = np.bitwise_or.reduce(low << np.arange(0, 64, 4, dtype=np.uint64), axis=2)
            short = np.concatenate([_bands(rows, width).astype(np.uint32).view(np.uint8), bits.view(np.uint8)], axis=1) if len(rows) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in short], pa.binary())], names=["doc_id", "marks"])

    return sketches.select("doc_id", "registers").mapInArrow(shorten, "doc_id long, marks binary")


def _outside_main(buckets: DataFrame, sketches: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """Pairs of each document outside its bucket's main component with similar ones of other components in the bucket.

    Such documents are held in blocks, past which their bucket streams, so a task's memory is bounded and only pairs
    that look similar leave it, each from the first bucket that it shares.
    """
    placed = buckets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    placed = stored(placed.join(several.select("bucket"), "bucket"), "open-buckets")  # few of all buckets
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("_main"), F.sum("n").alias("_all"))
    blocks = F.ceil((F.col("_all") - F.col("_main.n")) / BLOCK).cast("int")
    rows = placed.join(main.select("bucket", F.col("_main.component").alias("_main"), blocks.alias("_blocks")), "bucket").join(_marks(sketches, band_rows(similarity)), "doc_id")
    rows = rows.withColumn("outside", F.col("component") != F.col("_main"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    held = rows.where("outside").select("bucket", own.alias("block"), F.lit(0).alias("streamed"), "doc_id", "component", "outside", "marks")
    streamed = rows.select("bucket", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("block"), F.lit(1).alias("streamed"), "doc_id", "component", "outside", "marks")
    differ = 15 / 16 * (1 - similarity)
    most = REGISTERS * (differ + MARGIN * math.sqrt(differ * (1 - differ) / REGISTERS))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, block = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, part, kind, doc, component = (batch.column(i).to_numpy() for i in range(5))
            outside = batch.column(5).to_numpy(zero_copy_only=False)
            marks = np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            starts = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1]) | (kind[1:] != kind[:-1])))
            found = [np.zeros((0, 2), np.int64)]
            for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                if now != (bucket[a], part[a]):
                    now, block = (bucket[a], part[a]), []
                rows = doc[a:b], component[a:b], outside[a:b], marks[a:b]
                if kind[a] == 0:
                    block.append(rows)
                elif block:
                    held = [np.concatenate(x) for x in zip(*block, strict=True)]
                    for c in range(0, b - a, 512):
                        found.append(_similar(held, [x[c : c + 512] for x in rows], np.uint64(bucket[a] & 0xFFFFFFFF), most))
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.min(1)), pa.array(pairs.max(1))], names=["a", "b"])

    ordered = held.union(streamed).repartition("bucket", "block").sortWithinPartitions("bucket", "block", "streamed")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _similar(held: list[np.ndarray], rows: list[np.ndarray], bucket: np.uint64, most: float) -> np.ndarray:
    """Pairs of held and streamed documents whose marks differ in at most ``most`` registers."""
    (doc_a, component_a, _, marks_a), (doc_b, component_b, outside_b, marks_b) = held, rows
    short = marks_a.shape[1] - REGISTERS // 2  # the band hashes, before four bits of every register
    bits_a, bits_b = (np.ascontiguousarray(m[:, short:]).view(np.uint64) for m in (marks_a, marks_b))
    different = np.zeros((len(doc_a), len(doc_b)), np.uint16)
    for k in range(bits_a.shape[1]):
        x = bits_a[:, k : k + 1] ^ bits_b[None, :, k]
        x |= x >> np.uint64(2)
        different += np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x1111111111111111))
    once = ~outside_b[None] | (doc_a[:, None] < doc_b[None])  # two held documents meet twice
    i, j = np.nonzero((different <= most) & (component_a[:, None] != component_b[None]) & once)
    bands_a, bands_b = (np.ascontiguousarray(m[:, :short]).view(np.uint32) for m in (marks_a, marks_b))
    first = (bands_a[i] == bands_b[j]).argmax(1)
    here = bands_a[i, first] == bucket
    return np.stack([doc_a[i[here]], doc_b[j[here]]], 1)


def near_duplicates(documents: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``doc_id`` and ``text``.

    Documents are linked when their sets of ``width``-word shingles (ASCII case ignored) have that Jaccard similarity;
    ``component_id`` is the smallest doc_id reachable, and ``kept`` marks its document.  Null and empty texts are linked
    with nothing.  A row without doc_id has no component and is kept; repeated rows get equal results.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(sketch_documents(documents, width), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    different = stored(usable.join(classes, ["set_a", "set_b", "doc_id"], "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "registers"), "different")

    buckets = band_keys(different, band_rows(similarity))
    likely = stored(likely_pairs(neighbour_pairs(buckets), different, similarity), "likely-pairs")
    sides = likely.union(likely.select(F.col("b").alias("a"), F.col("a").alias("b"), "estimate"))
    # a document has at most two neighbours in each of its buckets, so these windows are small
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("estimate"), "b"))
    nearest = sides.withColumn("_rank", rank).where(F.col("_rank") <= NEAREST)
    first = stored(nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "nearest-pairs")
    links = stored(confirmed_links(first, documents, width, similarity), "confirmed")
    components = stored(connected_components(links), "components")

    rest = likely_pairs(_outside_main(buckets, different, components, similarity), different, similarity).select("a", "b").join(first, ["a", "b"], "left_anti")
    links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(confirmed_links(rest, documents, width, similarity))
    components = connected_components(links)

    named = sketches.join(classes.withColumnRenamed("doc_id", "_first"), ["set_a", "set_b"], "left")
    placed = named.join(components.withColumnRenamed("node", "_first"), "_first", "left")
    has_words = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return placed.select(
        "doc_id", "n_shingles", F.when(has_words, F.coalesce("component", "_first")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents (three-word shingles, 85 % alike), of which training keeps one each."""
    return near_duplicates(read(spark, folder, "documents"), width=3, similarity=0.85)
