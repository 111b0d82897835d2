"""Removal of passages that an earlier document already holds, by a sparse, distributed suffix array.

Every window of ``length`` bytes picks one suffix that starts inside it, by its content alone, so equal windows of two
documents pick equal suffixes and about one suffix in ``length / 3`` bytes is enough.  Only suffixes whose hash
several documents share go on.  Splitters sampled from the suffixes' leading bytes deal those into ranges; each range is
sorted by multikey quicksort, and windows around equal suffixes are compared.  A suffix so frequent that it fills several
ranges is compared within each of them first, and what is left of it across them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.llm.tables import read, stored
from eventledger.llm.text_arrays import buffers, mix, slices, span_hashes

LENGTH = 50
#: Bytes of text behind one range of suffixes, and behind one group of documents when passages are cut out.
RANGE_BYTES = 8 << 20
#: About how many documents the splitters are drawn from, of any length, and how many of their suffixes.
SAMPLED_DOCUMENTS, SAMPLED_SUFFIXES = 1500, 300_000

_ZSTD = pa.Codec("zstd", compression_level=3)
_RUN = ("i8", "i8", "i8")  # document, first window, number of windows
_SPREAD = (0x7FEB352D, 0x5851F42D)  # below 2**31, so that products of them and 32 bits stay positive
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


class Shape:
    """Sizes that follow from the window length: windows per suffix, compared suffix bytes, and bytes ranked to pick."""

    def __init__(self, length: int):
        if length < 16:
            raise ValueError("passages must have at least 16 bytes")
        self.length = length
        self.rank = 5 if length % 2 == 0 else 6
        self.spread = (length - self.rank + 1) // 2
        self.head = length - self.spread + 1
        self.before = self.spread - 1  # bytes that a window can reach before its suffix
        self.width = self.before + length


def pick_suffixes(data: np.ndarray, offsets: np.ndarray, shape: Shape) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Picked suffixes of concatenated texts: their position, and first and number of the windows that pick them."""
    size = len(data) - shape.rank + 1
    if len(data) < shape.length:
        return (np.zeros(0, np.int64),) * 3
    value = np.zeros(size, np.uint64)
    for k in range(shape.rank):
        value = (value << np.uint64(8)) | data[k : k + size]
    # the smallest hash in a window wins, and the first of equal ones
    least = (mix(value) & np.uint64(0xFFFFFFFF00000000)) | np.arange(size, dtype=np.uint64)
    span, choices = 1, 2 * shape.spread
    while 2 * span <= choices:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < choices:
        least = np.minimum(least[: span - choices], least[choices - span :])
    window = np.arange(len(data) - shape.length + 1)
    suffix = window + ((least & np.uint64(0xFFFFFFFF)).astype(np.int64) - window) % shape.spread
    doc_end = np.repeat(offsets[1:], np.diff(offsets))[: len(window)]
    whole = window + shape.length <= doc_end
    new = np.ones(len(window), bool)
    new[1:] = (suffix[1:] != suffix[:-1]) | ~whole[:-1]
    begin = np.flatnonzero(new & whole)
    ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    return suffix[begin], begin, ends - begin + 1


def heads(data: np.ndarray, suffix: np.ndarray, shape: Shape) -> np.ndarray:
    """The compared bytes of each suffix as fixed-size strings."""
    return np.lib.stride_tricks.sliding_window_view(data, shape.head)[suffix].copy().view(f"S{shape.head}").ravel()


def multikey_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte strings of one length, and the number of each one's group of equals in that order.

    Strings are split by their first eight bytes, and only those still equal by the next eight.
    """
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    words = padded.view(">u8").astype(np.uint64)
    order, group = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for column in words.T:
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        size = np.diff(np.append(starts, len(group)))
        tied = np.flatnonzero(np.repeat(size > 1, size))
        by = np.lexsort((column[order[tied]], group[tied]))
        order[tied] = order[tied][by]
        key = column[order]
        group = np.cumsum(np.append(False, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))) if len(rows) else group
    return order, group


def window_hashes(contexts: np.ndarray, low: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``count`` windows from column ``low`` on in each row, one after another."""
    up, down = (np.array([pow(b, i, 2**64) for i in range(contexts.shape[1] + 1)], np.uint64) for b in (_BASE, _INVERSE))
    out = []
    for start in range(0, len(contexts), 8192):
        part, n = contexts[start : start + 8192], count[start : start + 8192]
        total = np.zeros((len(part), contexts.shape[1] + 1), np.uint64)
        np.cumsum(mix(part.astype(np.uint64) + np.uint64(1)) * up[:-1], axis=1, out=total[:, 1:])
        row = np.repeat(np.arange(len(part)), n)
        at = np.repeat(low[start : start + 8192] - np.cumsum(n) + n, n) + np.arange(n.sum())
        out.append(mix((total[row, at + length] - total[row, at]) * down[at]))
    return np.concatenate([*out, np.zeros(0, np.uint64)])


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of one length, compressed byte position by byte position."""
    planes = (np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() if a.dtype.kind != "V" else a.tobytes() for a in arrays)
    return _ZSTD.compress(b"".join(planes), asbytes=True)


def _unpack(raw: bytes, n: int, *kinds: str) -> list[np.ndarray]:
    sizes = [np.dtype(k).itemsize for k in kinds]
    data = np.frombuffer(_ZSTD.decompress(raw, decompressed_size=sum(sizes) * n, asbytes=True), np.uint8)
    out, start = [], 0
    for kind, size in zip(kinds, sizes, strict=True):
        part = data[start : start + size * n]
        out.append(part.view(kind) if kind[0] == "V" else np.ascontiguousarray(part.reshape(size, n).T).view(kind).ravel())
        start += size * n
    return out


def _unpack_all(rows: list[dict], *kinds: str) -> list[np.ndarray]:
    parts = [_unpack(r["packed"], r["n"], *kinds) for r in rows]
    return [np.concatenate([np.zeros(0, k), *(p[i] for p in parts)]) for i, k in enumerate(kinds)]


def _cuts(part: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal values."""
    if not len(part):
        return []
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist()
    return list(zip(starts, [*starts[1:], len(part)], strict=True))


def shared_suffixes(texts: DataFrame, shape: Shape, groups: int) -> DataFrame:
    """Places of the suffixes whose heads several documents hold, packed by ``doc_group``.

    Heads are compared by hash.  What a slice of documents already shares is settled there, so a head costs each slice
    one row at most however many documents hold it.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1):
                data, offsets = buffers(piece.column(1))
                suffix, begin, _ = pick_suffixes(data, offsets, shape)
                row = np.searchsorted(offsets, begin, "right") - 1
                doc, place = piece.column(0).to_numpy()[row], suffix - offsets[row]
                key = span_hashes(data, suffix, suffix + shape.head)
                order = np.argsort(key)
                key, doc, place = key[order], doc[order], place[order]
                shared, first = _in_several(key, doc)
                known = pack_places(doc[shared], place[shared], groups)
                yield pa.RecordBatch.from_arrays([pc.subtract(-1, known[0]), known[1], known[2]], names=["part", "n", "packed"])
                ask = ~shared | first
                key, doc, place = key[ask], doc[ask], place[ask]
                order = np.argsort(key % np.uint64(groups), kind="stable")
                part, key, doc, place = (key % np.uint64(groups))[order].astype(np.int64), key[order], doc[order], place[order]
                cuts = _cuts(part)
                packed = [_pack(key[a:b] >> np.uint64(16), doc[a:b], place[a:b]) for a, b in cuts]
                sizes = [b - a for a, b in cuts]
                yield pa.RecordBatch.from_arrays([pa.array(part[[a for a, _ in cuts]]), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], names=["part", "n", "packed"])

    def answer(table: pa.Table) -> pa.Table:
        names = ["doc_group", "n", "packed"]
        if table.column("part")[0].as_py() < 0:  # settled already
            return pa.table([pc.subtract(-1, table.column("part")), table.column("n"), table.column("packed")], names=names)
        key, doc, place = _unpack_all(table.to_pylist(), "u8", "i8", "i8")
        order = np.argsort(key)
        shared = order[_in_several(key[order], doc[order])[0]]
        return pa.table(pack_places(doc[shared], place[shared], groups), names=names)

    asked = texts.mapInArrow(deal, "part long, n long, packed binary")
    return asked.groupBy("part").applyInArrow(answer, "doc_group long, n long, packed binary")


def _in_several(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: which of them several documents hold, and which are the first of their kind."""
    first = np.append(True, key[1:] != key[:-1])[: len(key)]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, bool), first
    several = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
    return np.repeat(several, np.diff(np.append(starts, len(key)))), first


def sample_splitters(texts: DataFrame, ranges: int, rows: int, shape: Shape, size: int = 0) -> np.ndarray:
    """Heads that cut the suffixes into ``ranges`` ranges of about equal size; a frequent one may occur repeatedly.

    ``size`` is the number of bytes in all ``rows``; by it, long texts are drawn from more thinly.  Only the drawn heads
    reach the driver.
    """
    if ranges < 2:
        return np.zeros(0, f"S{shape.head}")
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, rows))
    suffixes = max(1.0, 2 * share * size / shape.spread)  # more than are picked
    least = np.uint64(min(1.0, SAMPLED_SUFFIXES / suffixes) * (2**64 - 2**12))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 0):
                data, offsets = buffers(piece.column(0))
                suffix = pick_suffixes(data, offsets, shape)[0]
                suffix = suffix[mix(suffix.astype(np.uint64) + np.uint64(1)) <= least]
                yield pa.RecordBatch.from_arrays([pa.array([bytes(data[i : i + shape.head]) for i in suffix.tolist()], pa.binary())], names=["head"])

    drawn = texts.sample(share, seed=7).select("text").mapInArrow(draw, "head binary").toArrow().column(0).to_pylist()
    sample = np.sort(np.array(drawn, f"S{shape.head}"))
    return sample[np.arange(1, ranges) * len(sample) // ranges] if len(sample) else sample


def group_of(doc: np.ndarray, groups: int) -> np.ndarray:
    """The group of each document: a hash of its id, so that ids in even steps are spread, too."""
    low, high = doc & 0xFFFFFFFF, (doc >> 32) & 0xFFFFFFFF
    return (((low * _SPREAD[0]) ^ (high * _SPREAD[1])) >> 20) % groups


def group_column(doc: Column, groups: int) -> Column:
    """``group_of`` as a column."""
    low, high = doc.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(doc, 32)
    return F.shiftright((low * _SPREAD[0]).bitwiseXOR(high * _SPREAD[1]), 20) % groups


def deal_suffixes(grouped: DataFrame, places: DataFrame, splitters: np.ndarray, shape: Shape) -> DataFrame:
    """Rows of ``part`` (a range) and packed suffixes with their surroundings, document and place.

    ``grouped`` has the texts and ``places`` the suffixes that are dealt, both by ``doc_group``.
    """

    def deal(texts: pa.Table, places: pa.Table) -> pa.Table:
        doc, start, count = _unpack_all(places.to_pylist(), *_RUN)
        by_doc = np.argsort(doc, kind="stable")
        doc, start, count = doc[by_doc], start[by_doc], count[by_doc]
        wanted_doc = np.repeat(doc, count)
        wanted_place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(len(wanted_doc))
        found: list[tuple[np.ndarray, ...]] = []
        for batch in texts.select(["doc_id", "text"]).combine_chunks().to_batches():
            for piece in slices(batch, 1):
                data, offsets = buffers(piece.column(1))
                suffix, begin, count = pick_suffixes(data, offsets, shape)
                ids = piece.column(0).to_numpy()
                low, high = np.searchsorted(wanted_doc, ids), np.searchsorted(wanted_doc, ids, "right")
                wanted = np.zeros(len(data) + 1, bool)
                for i in np.flatnonzero(high > low):
                    wanted[offsets[i] + wanted_place[low[i] : high[i]]] = True
                use = wanted[suffix]
                suffix, begin, count = suffix[use], begin[use], count[use]
                if len(suffix):
                    row = np.searchsorted(offsets, begin, "right") - 1
                    padded = np.concatenate([np.zeros(shape.before, np.uint8), data, np.zeros(shape.length, np.uint8)])
                    contexts = np.lib.stride_tricks.sliding_window_view(padded, shape.width)[suffix].copy()
                    low, column = (begin - suffix + shape.before)[:, None], np.arange(shape.width)
                    contexts[(column < low) | (column >= low + count[:, None] + shape.length - 1)] = 0  # outside its windows
                    found.append((contexts, heads(data, suffix, shape), ids[row], suffix - offsets[row], low.ravel(), count))
        if not found:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.binary())], names=["part", "n", "packed"])
        contexts, head, doc, place, low, count = (np.concatenate(x) for x in zip(*found, strict=True))
        first, last = np.searchsorted(splitters, head), np.searchsorted(splitters, head, "right")
        wide = last - first > 1  # ranges that one suffix fills are shared out by document
        part = np.where(wide, first + 1 + (mix(doc.view(np.uint64)) % np.maximum(1, last - first).astype(np.uint64)).astype(np.int64), last)
        order = np.lexsort((head, part))
        cuts = _cuts(part[order])
        packed = []
        for a, b in cuts:
            own = order[a:b]
            rows = contexts[own].view(f"V{shape.width}").ravel()
            packed.append(_pack(rows, doc[own], place[own], low[own].astype(np.int16), count[own].astype(np.int16), wide[own]))
        return pa.table([pa.array(part[order][[a for a, _ in cuts]]), pa.array([b - a for a, b in cuts], pa.int64()), pa.array(packed, pa.binary())], names=["part", "n", "packed"])

    return grouped.groupBy("doc_group").cogroup(places.groupBy("doc_group")).applyInArrow(deal, "part long, n long, packed binary")


def compare_ranges(dealt: DataFrame, shape: Shape, groups: int) -> DataFrame:
    """Windows that a smaller document also holds, packed by ``doc_group``, and windows to compare across ranges.

    The latter have a null ``doc_group``; ``hash``, ``doc_id`` and ``place`` tell the window.
    """
    schema = "doc_group long, n long, packed binary, hash long, doc_id long, place long"

    def compare(table: pa.Table) -> pa.Table:
        contexts, doc, place, low, count, wide = _unpack_all(table.to_pylist(), f"V{shape.width}", "i8", "i8", "i2", "i2", "?")
        contexts = contexts.view(np.uint8).reshape(len(doc), shape.width)
        order, group = multikey_order(contexts[:, shape.before : shape.before + shape.head])
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        several = np.minimum.reduceat(doc[order], starts) < np.maximum.reduceat(doc[order], starts)
        use = order[several[group] | wide[order]]
        doc, place, low, count, wide = doc[use], place[use], low[use].astype(np.int64), count[use].astype(np.int64), wide[use]
        keys = window_hashes(contexts[use], low, count, shape.length)
        row = np.repeat(np.arange(len(use)), count)
        start = np.repeat(place - shape.before + low - np.cumsum(count) + count, count) + np.arange(len(keys))
        found = later_documents(keys, doc[row])
        out = pack_places(doc[row][found], start[found], groups)
        open_ = ~found & wide[row]
        n = int(open_.sum())
        left = [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), keys[open_].view(np.int64), doc[row][open_], start[open_]]
        empty = [pa.nulls(len(out[0]), pa.int64())] * 3
        return pa.table([pa.concat_arrays([pa.array(a), pa.array(b)]) for a, b in zip([*out, *empty], left, strict=True)], names=[f.split()[0] for f in schema.split(", ")])

    return dealt.groupBy("part").applyInArrow(compare, schema)


def later_documents(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """True where a smaller document has the same key."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys)
    ranked = keys[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    least = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.append(starts, len(keys))))
    out = np.zeros(len(keys), bool)
    out[order] = doc[order] > least
    return out


def pack_places(doc: np.ndarray, start: np.ndarray, groups: int) -> list[pa.Array]:
    """Runs of neighbouring windows, packed by document group."""
    order = np.lexsort((start, doc, group_of(doc, groups)))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] - start[:-1] > 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(first) else first
    doc, start, count = doc[first], start[first], start[last] - start[first] + 1
    group = group_of(doc, groups)
    cuts = _cuts(group)
    packed = [_pack(doc[a:b], start[a:b], count[a:b]) for a, b in cuts]
    return [pa.array(group[[a for a, _ in cuts]], pa.int64()), pa.array([b - a for a, b in cuts], pa.int64()), pa.array(packed, pa.binary())]


def remove_repeats(documents: DataFrame, length: int = LENGTH, range_bytes: int = RANGE_BYTES, cut_text: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` to every document.

    A byte goes when it lies in a string of ``length`` bytes that also starts in a document with a smaller doc_id, judged
    on the input.  With ``cut_text`` the column ``text`` holds what is left, and a character goes only as a whole.  A null
    text counts as empty (and stays null); rows without doc_id lose nothing and take nothing from others; rows with
    the same doc_id leave each other alone.  Input columns named like a result are replaced.
    """
    shape = Shape(length)
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long")).alias("bytes"), F.count("*").alias("rows")).first()
    groups = max(1, math.ceil((size["bytes"] or 0) / range_bytes))
    splitters = sample_splitters(texts, groups, size["rows"], shape, size["bytes"] or 0)
    shared = stored(shared_suffixes(texts, shape, groups), "shared-suffixes")
    by_group = texts.withColumn("doc_group", group_column(F.col("doc_id"), groups))
    found = stored(compare_ranges(deal_suffixes(by_group, shared, splitters, shape), shape, groups), "repeated-windows")
    places = found.where("doc_group is not null").select("doc_group", "n", "packed")
    if len(np.unique(splitters)) < len(splitters):
        left = found.where("doc_group is null").select("hash", "doc_id", "place")
        least = left.groupBy("hash").agg(F.min("doc_id").alias("_first"))
        later = left.join(least, "hash").where("doc_id > _first").select("doc_id", "place")

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(pack_places(batch.column(0).to_numpy(), batch.column(1).to_numpy(), groups), names=["doc_group", "n", "packed"])

        places = places.union(later.mapInArrow(pack, "doc_group long, n long, packed binary"))

    made = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kept = documents.select([F.col(f"`{c}`") for c in documents.columns if c not in made and (cut_text or c != "text")])
    out = T.StructType(list(kept.schema) + [T.StructField(n, T.StringType() if n == "kept_sha256" else T.LongType()) for n in made])

    names = kept.columns

    def cut(rows: pa.Table, places: pa.Table) -> pa.Table:
        return cut_places(rows, places, length, cut_text, names)

    group = "doc_group"
    while group in documents.columns:
        group += "_"
    by_text = F.pmod(F.hash("text"), F.lit(groups)).cast("long")
    grouped = documents.select([F.col(f"`{c}`") for c in dict.fromkeys([*kept.columns, "text", "doc_id"])]).withColumn(
        group, F.coalesce(group_column(F.col("doc_id").cast("long"), groups), by_text)
    )
    return grouped.groupBy(group).cogroup(places.groupBy("doc_group")).applyInArrow(cut, out)


def cut_places(rows: pa.Table, places: pa.Table, length: int, cut_text: bool, names: list[str]) -> pa.Table:
    """The documents of one group without the bytes of the given windows."""
    doc, start, count = _unpack_all(places.select(["n", "packed"]).to_pylist(), *_RUN)
    order = np.argsort(doc, kind="stable")
    doc, start, end = doc[order], start[order], (start + count + length - 1)[order]
    texts, ids = rows.column("text"), rows.column("doc_id")
    sizes, removed, spans, digests, left = [], [], [], [], []
    for i in range(rows.num_rows):
        text, doc_id = texts[i], ids[i].as_py()
        raw = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        low, high = (0, 0) if doc_id is None else np.searchsorted(doc, [doc_id, doc_id + 1])
        gone = np.zeros(len(raw) + 2, np.int32)
        if high > low:
            np.add.at(gone, start[low:high] + 1, 1)
            np.add.at(gone, end[low:high] + 1, -1)
        gone = np.cumsum(gone) > 0
        inside = gone[1:-1]
        sizes.append(len(raw))
        removed.append(int(inside.sum()))
        spans.append(int((inside & ~gone[:-2]).sum()))
        digests.append(hashlib.sha256(raw[~inside].tobytes()).hexdigest())
        if cut_text:
            whole = np.cumsum((raw & 0xC0) != 0x80) - 1
            partly = np.zeros(len(raw) + 1, bool)
            partly[whole[~inside]] = True  # characters that keep a byte
            left.append(raw[partly[whole]].tobytes().decode() if text.is_valid else None)
    columns = [pa.array(left, pa.string()) if n == "text" else rows.column(n) for n in names]
    return pa.table([*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())], names=[*names, "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one holds."""
    return remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
