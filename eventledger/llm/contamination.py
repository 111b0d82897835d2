"""Benchmark decontamination: which documents hold a benchmark item, word edits allowed.

A random walk over a word sequence (the CGK embedding) turns edit distance into Hamming distance, so sampling places
of the walk hashes similar sequences alike.  Item-sized windows of every document are embedded with the same random
bits as the items; walks and samples are repeated until items with the allowed edits are found at the target rate,
and an exact alignment decides about each candidate.  Long items are searched for by their segments, of which at least
one has no more than its share of the edits.  Texts never leave their task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.tables import read
from eventledger.llm.text_arrays import Words, map_texts, mix, slices

#: Share of an item's words that may be changed, dropped or added.
EDIT_SHARE = 0.15
TARGET_RECALL = 0.98
SAMPLED_PLACES = 5
MOST_WALKS = 64
#: Longest sequence, in words, that so many walks find at the target rate; longer items are cut into equal segments.
LONGEST_SEGMENT = 60
#: Items are searched for in windows of the shortest item of their size class; sizes in a class differ by this factor.
SIZE_STEP = 1.25
#: Shortest item, in words, that is searched for with edits; shorter ones are phrases that must occur word for word.
LEAST_WORDS = 8
#: Items that are searched for in one pass over the documents; more are searched in further passes.
ITEMS_PER_PASS = 20_000

_PAD = np.uint64(1)


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one."""
    return mix(words[:-1] * np.uint64(3) + words[1:])


def phrase_keys(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    keys = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        keys = mix(keys + words[k : k + len(keys)] + np.uint64(1))
    return keys


def member(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``known`` ones; a small table of leading bits settles most of them."""
    table = np.zeros(1 << 16, bool)
    table[(known >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(table[(values >> np.uint64(48)).astype(np.int64)])
    out = np.zeros(len(values), bool)
    out[maybe] = known[np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)] == values[maybe]
    return out


def walks(words: np.ndarray, start: np.ndarray, stop: np.ndarray, sampled: np.ndarray) -> np.ndarray:
    """Hashes of the sampled places of several walks over each ``words[start:stop]``: a row per walk.

    Each step writes the current word and moves on if a random bit, drawn for that walk, step and word, says so.
    ``sampled`` tells for each walk which steps' words are hashed.
    """
    at = np.repeat(start[None], len(sampled), 0)
    out = np.zeros(at.shape, np.uint64)
    salt = (np.arange(len(sampled), dtype=np.uint64) * np.uint64(1_000_003))[:, None]
    for step in range(sampled.shape[1]):
        now = np.where(at < stop, words[np.minimum(at, len(words) - 1)], _PAD)
        out = np.where(sampled[:, step : step + 1], mix(out + now), out)
        at += (mix(now + (salt + np.uint64(step + 1))) >> np.uint64(63)).astype(np.int64)
    return out


def alignment(items: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn each row of ``items`` into a part of the same row of ``regions``, by where it ends."""
    column = np.arange(regions.shape[1] + 1)
    best = np.zeros((len(items), len(column)), np.int64)
    for i in range(items.shape[1]):
        step = best + 1
        step[:, 1:] = np.minimum(step[:, 1:], best[:, :-1] + (regions != items[:, i : i + 1]))
        best = np.minimum.accumulate(step - column, axis=1) + column
    return best


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The parts one after another, and where each begins."""
    return np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])


def _between(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ``count`` places from each ``low`` on, one after another."""
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


class Benchmark:
    """Benchmark items as word hashes, and the walks whose samples find them."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        words = Words(pa.array([t or "" for t in texts], pa.string()), lower=True)
        hashes = words.hashes()
        rows = [i for i in range(len(ids)) if words.count[i] >= LEAST_WORDS]
        phrases = [i for i in range(len(ids)) if 0 < words.count[i] < LEAST_WORDS]
        self.ids = [ids[i] for i in rows + phrases]
        self.items = [hashes[words.first[i] : words.first[i + 1]] for i in rows]
        self.pairs = np.unique(np.concatenate([*(word_pairs(x) for x in self.items), np.zeros(0, np.uint64)]))
        #: sorted hashes of the phrases of each length, and their items
        self.phrases: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in sorted({int(words.count[i]) for i in phrases}):
            which = np.array([k for k, i in enumerate(phrases) if words.count[i] == n])
            keys = np.concatenate([phrase_keys(hashes[words.first[phrases[k]] :][:n], n) for k in which])
            order = np.argsort(keys, kind="stable")
            self.phrases[n] = keys[order], len(rows) + which[order]
        cut = [np.array_split(x, math.ceil(len(x) / LONGEST_SEGMENT)) for x in self.items]
        self.segments = [part for parts in cut for part in parts]
        self.owner = np.repeat(np.arange(len(cut)), [len(parts) for parts in cut])
        self.offset = np.array([at for parts in cut for at in _joined(parts)[1]], np.int64)
        by_size: dict[int, list[int]] = {}
        for i, segment in enumerate(self.segments):
            by_size.setdefault(int(math.log(len(segment) / LEAST_WORDS, SIZE_STEP)), []).append(i)
        self.tables = [self._table(which) for _, which in sorted(by_size.items())]

    @staticmethod
    def edits(length: int) -> int:
        return int(length * EDIT_SHARE)

    def _table(self, which: list[int]) -> tuple[int, int, np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Window size, word pairs it must hold, sampled steps, and each walk's sorted hashes with their segments.

        There are as many walks as it takes to find the target share of copies with the allowed edits.
        """
        size = min(len(self.segments[i]) for i in which)
        random = np.random.default_rng(size)
        sampled = np.zeros((MOST_WALKS, 2 * size), bool)
        for row in sampled:
            row[random.choice(2 * size, SAMPLED_PLACES, replace=False)] = True
        flat, start = _joined([self.segments[i][:size] for i in which])
        keys = walks(flat, start, start + size, sampled)
        trials = np.resize(np.arange(len(which)), 200)
        copies = [self._edited(self.segments[which[t]], random)[:size] for t in trials]
        flat, start = _joined(copies)
        found = walks(flat, start, start + [len(x) for x in copies], sampled) == keys[:, trials]
        recall = np.logical_or.accumulate(found).mean(axis=1)
        n = min(int(np.searchsorted(recall, TARGET_RECALL)) + 1, MOST_WALKS)
        order = np.argsort(keys[:n], axis=1, kind="stable")
        # k edits leave at least size - 1 - 2k of the segment's word pairs in the window; few other windows have as many
        least = size - 1 - 2 * max(self.edits(len(self.segments[i])) for i in which)
        return size, least, sampled[:n], np.take_along_axis(keys[:n], order, 1), np.array(which)[order]

    def _edited(self, item: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """A copy with as many random word edits as are allowed."""
        words = item.tolist()
        for _ in range(self.edits(len(item))):
            at, kind = int(random.integers(len(words))), int(random.integers(3))
            words[at : at + (kind != 0)] = [] if kind == 1 else [int(random.integers(2, 2**63))]
        return np.array(words, np.uint64)

    def search(self, texts: pa.Array, phrases: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text row, item, edits and first word of the best place of each item in each text that holds it."""
        words = Words(texts, lower=True)
        hashes = words.hashes()
        found = [self._phrases(hashes, words, n) for n in self.phrases] if phrases else []
        if len(hashes) > 1 and len(self.pairs):
            known = np.zeros(len(hashes) + 1, np.int64)
            np.cumsum(member(self.pairs, word_pairs(hashes)), out=known[1:-1])
            known[-1] = known[-2]
            stop = words.first[words.doc + 1]
            every = np.arange(len(hashes))
            for size, least, sampled, keys, segments in self.tables:
                end = np.minimum(every + size, stop)
                start = every[known[end - 1] - known[:-1] >= least]
                pairs = [np.zeros((0, 2), np.int64)]
                for part in range(0, len(start), 4096):
                    at = start[part : part + 4096]
                    for own, key, segment in zip(walks(hashes, at, end[at], sampled), keys, segments, strict=True):
                        low, high = np.searchsorted(key, own), np.searchsorted(key, own, "right")
                        count = high - low
                        pairs.append(np.stack([np.repeat(at, count), segment[_between(low, count)]], 1))
                at, segment = np.unique(np.concatenate(pairs), axis=0).T
                doc, at, item = np.unique(np.stack([words.doc[at], at - self.offset[segment], self.owner[segment]], 1), axis=0).T
                length = np.array([len(x) for x in self.items])[item]
                for n in np.unique(length):
                    same = np.flatnonzero(length == n)
                    step = max(1, min(4096, (1 << 18) // int(n)))
                    for part in range(0, len(same), step):
                        rows = same[part : part + step]
                        found.append(self._verify(hashes, words.first, doc[rows], at[rows], item[rows], int(n)))
        if not found:
            return tuple(np.zeros(0, np.int64) for _ in range(4))
        doc, item, edits, at = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((at, edits, item, doc))
        doc, item, edits, at = doc[order], item[order], edits[order], at[order]
        best = np.ones(len(doc), bool)
        best[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
        return doc[best], item[best], edits[best], (at - words.first[doc])[best]

    def _phrases(self, hashes: np.ndarray, words: Words, n: int) -> tuple[np.ndarray, ...]:
        """The first place of each phrase of ``n`` words in each text."""
        keys, items = self.phrases[n]
        own = phrase_keys(hashes, n)
        at = np.flatnonzero(member(keys, own))
        at = at[at + n <= words.first[words.doc[at] + 1]]
        at = at[np.unique(np.stack([words.doc[at].astype(np.uint64), own[at]], 1), axis=0, return_index=True)[1]]
        low = np.searchsorted(keys, own[at])
        count = np.searchsorted(keys, own[at], "right") - low
        at, item = np.repeat(at, count), items[_between(low, count)]
        return words.doc[at], item, np.zeros(len(at), np.int64), at

    def _verify(self, hashes, first, doc, at, item, n) -> tuple[np.ndarray, ...]:
        slack = self.edits(n)
        place = at[:, None] + np.arange(-slack, n + slack)
        inside = (place >= first[doc][:, None]) & (place < first[doc + 1][:, None])
        regions = np.where(inside, hashes[np.clip(place, 0, len(hashes) - 1)], _PAD)
        items = np.stack([self.items[i] for i in item])
        edits = alignment(items, regions).min(axis=1)
        good = edits <= slack
        doc, at, item, edits = doc[good], at[good], item[good], edits[good]
        if n > LONGEST_SEGMENT and len(at):  # edits before the segment move the start, which the way back finds
            at = at + n + slack - alignment(items[good, ::-1], regions[good, ::-1]).argmin(axis=1)
        return doc, item, edits, at


def benchmarks(items: DataFrame) -> Iterator[Benchmark]:
    """The items in blocks of at most ``ITEMS_PER_PASS`` or so, each small enough to be sent to every task."""
    blocks = math.ceil(items.count() / ITEMS_PER_PASS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        yield Benchmark(part.column("item_id").to_pylist(), part.column("text").to_pylist())


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` with the fewest ``edits`` and the ``first_word`` of that place.

    A document holds an item when some part of it equals the item but for ``EDIT_SHARE`` of its words; ASCII case is
    ignored.  Items of under ``LEAST_WORDS`` words must occur word for word.  Null and empty texts match nothing.
    Repeated rows of documents or items give repeated pairs.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, edits long, first_word long"
    source = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = spark.createDataFrame([], schema)
    for benchmark in benchmarks(items):
        shared = spark.sparkContext.broadcast(benchmark)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids = np.array([-1 if i is None else i for i in shared.value.ids] or [0], np.int64)
            for batch in batches:
                for part in slices(batch, 1):
                    row, item, edits, at = shared.value.search(part.column(1))
                    item_id = pa.array(ids[item], mask=np.array([shared.value.ids[i] is None for i in item], bool))
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), item_id, pa.array(edits), pa.array(at)], names=["doc_id", "item_id", "edits", "first_word"])

        found = found.union(source.mapInArrow(search, schema))
    return found


def drop_leaks(documents: DataFrame, items: DataFrame, phrases: bool = False) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Items of under ``LEAST_WORDS`` words also occur by chance; they remove a document only if ``phrases`` says so.
    """
    clean = documents
    for benchmark in benchmarks(items):
        shared = documents.sparkSession.sparkContext.broadcast(benchmark)

        def holds(texts: pa.Array, shared=shared) -> dict[str, np.ndarray]:
            out = np.zeros(len(texts), bool)
            out[shared.value.search(texts, phrases)[0]] = True
            return {"_holds": out}

        clean = map_texts(clean, "text", holds, "_holds boolean").where(~F.col("_holds")).drop("_holds")
    return clean


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, to keep test questions out of the training text."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
