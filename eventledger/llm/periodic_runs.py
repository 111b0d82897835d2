"""Periodic runs of words: stretches that repeat one phrase back to back, as broken generators and scrapers leave them.

A run is a stretch of consecutive words with smallest period ``q`` and at least ``max(LEAST_LENGTH, 2 * q)`` words that
can't be extended.  The words of a run that equal the word ``q`` places later form a stretch of their own on the
diagonal of lag ``q``, at least ``max(LEAST_LENGTH - q, q)`` words long.  So lags are searched in classes ``[low, 2 * low)``:
of every ``low / 2`` places one is an anchor, and each such stretch holds the whole k-gram of some anchor.  An index of
the k-grams that occur twice gives every anchor's partners within the class; a pair is a seed, which is extended word
by word in both directions.  A table of the furthest place covered on each lag keeps a stretch from being extended twice.

An anchor has at most as many partners as its class has lags, so a text of n words gives O(n) pairs per class, and
O(n log n) in all, however often its phrases occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.llm.text_arrays import Words, covered, map_texts, mix, per_text, repeated

LEAST_LENGTH = 12
RUNS = "array<struct<start:long,length:long,period:long>>"

_PAIRS_AT_ONCE = 1 << 21
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_codes(words: Words) -> np.ndarray:
    """A number per word: equal for equal words of one text, different for words of different texts."""
    length = np.concatenate(([0], np.cumsum(words.end - words.start)))
    kind = pa.large_binary() if length[-1] >= 2**31 else pa.binary()
    offsets = length.astype(np.int64 if length[-1] >= 2**31 else np.int32)
    packed = pa.Array.from_buffers(kind, len(words.start), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[words.inside])])
    encoded = packed.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + words.doc * (len(encoded.dictionary) + 1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _ODD + right)


def _classes(codes: np.ndarray) -> Iterator[tuple[int, int, int, int, np.ndarray, np.ndarray]]:
    """Lag classes ``low, high`` with their ``k`` and anchor step, the places of k-grams that occur twice, and their keys."""
    size = len(codes)
    if size < LEAST_LENGTH:
        return
    word = mix(codes.astype(np.uint64) + np.uint64(1))
    k, low, step = LEAST_LENGTH // 2, 1, 1
    key = word[: size - k + 1]
    for n in range(1, k):
        key = _joined(key, word[n : n + size - k + 1])
    at = np.arange(size - k + 1)
    high = LEAST_LENGTH
    while True:
        twice, _ = repeated(key)
        at, key = at[twice], key[twice]
        if not len(at):
            return
        yield low, high, k, step, at, key
        # A longer gram is two of these that overlap; it can only occur twice where both do.
        low, high, step = high, 2 * high, high // 2
        shift = step + 1 - k
        k = step + 1
        after = np.searchsorted(at, at + shift)
        both = at[np.minimum(after, len(at) - 1)] == at + shift
        at, key = at[both], _joined(key[both], key[after[both]])


def _seeds(low: int, high: int, step: int, at: np.ndarray, key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Anchors and lags of all pairs of equal k-grams in the class, ordered by lag and place, in blocks of rising places."""
    order = np.argsort(key, kind="stable")
    group = np.concatenate(([0], np.cumsum(key[order[1:]] != key[order[:-1]])))
    wide = int(at[-1]) + high + 1
    index = group * wide + at[order]
    anchored = at[order] % step == 0
    anchor = index[anchored]
    anchor = anchor[np.argsort(anchor % wide)]
    first, last = np.searchsorted(index, anchor + low), np.searchsorted(index, anchor + high)
    total = np.concatenate(([0], np.cumsum(last - first)))
    start = 0
    while start < len(anchor):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + _PAIRS_AT_ONCE, "right")) - 1)
        many = last[start:stop] - first[start:stop]
        source = np.repeat(np.arange(start, stop), many)
        partner = np.arange(len(source)) - np.repeat(total[start:stop] - total[start], many) + first[source]
        place, lag = anchor[source] % wide, index[partner] - anchor[source]
        by = np.lexsort((place, lag))
        yield place[by], lag[by]
        start = stop


def _reach(codes: np.ndarray, place: int, lag: int, direction: int) -> int:
    """How many words from ``place`` on, in one direction, equal the word ``lag`` later; the stretch is read in growing blocks."""
    limit = len(codes) - lag - place if direction > 0 else place + 1
    done, block = 0, 64
    while done < limit:
        many = min(block, limit - done)
        start = place + done if direction > 0 else place - done - many + 1
        differs = np.flatnonzero(codes[start : start + many] != codes[start + lag : start + lag + many])
        if len(differs):
            return done + int(differs[0] if direction > 0 else many - 1 - differs[-1])
        done, block = done + many, 2 * block
    return done


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in ``codes``, by start, then period."""
    runs: dict[tuple[int, int], int] = {}
    inside = np.zeros(len(codes), np.int64)  # furthest end of a run of a period up to k that holds the place
    waiting: list[tuple[int, int, int]] = []
    for low, high, k, step, at, key in _classes(codes):
        for start, end, period in waiting:
            if period <= k:
                np.maximum(inside[start:end], end, out=inside[start:end])
        waiting = [w for w in waiting if w[2] > k]
        furthest: dict[int, int] = {}
        for places, lags in _seeds(low, high, step, at, key):
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(lags)) + 1, [len(lags)])) if len(lags) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                lag = int(lags[a])
                # Two equal k-grams inside one run of a period up to k lie on a diagonal of that run alone.
                here = places[a:b]
                here = here[inside[here] < here + lag + k]
                i = int(np.searchsorted(here, furthest.get(lag, 0)))
                while i < len(here):
                    place = int(here[i])
                    ahead = _reach(codes, place, lag, 1)
                    end = place + ahead
                    start = place - _reach(codes, place - 1, lag, -1) if ahead and place else place
                    furthest[lag] = max(end, place + 1)
                    i = max(i + 1, int(np.searchsorted(here, end)))
                    span = (start, end + lag)
                    # A stretch with a smaller period is that period's run, found before.
                    if end - start >= max(lag, LEAST_LENGTH - lag) and span not in runs:
                        runs[span] = lag
                        if lag <= k:
                            np.maximum(inside[start : end + lag], end + lag, out=inside[start : end + lag])
                        else:
                            waiting.append((*span, lag))
    found = np.array([(start, end - start, lag) for (start, end), lag in runs.items()], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    length = words.end - words.start
    ends = np.cumsum(length[kept] + 1)  # each word with the space behind it
    made = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    letters = np.ones(len(made), bool)
    letters[ends - 1] = False
    made[letters] = words.data[words.inside][np.repeat(kept, length)]
    many = per_text(kept, words.first)
    offsets = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(many)))]
    last = offsets[1:][many > 0] - 1  # no space behind the last word of a text
    made = np.delete(made, last)
    offsets = offsets - np.concatenate(([0], np.cumsum(many > 0)))
    return pa.Array.from_buffers(pa.string(), len(many), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(made)])


def measure(texts: pa.Array) -> dict[str, pa.Array]:
    """Runs and collapsed text of one slice of texts."""
    words = Words(texts)
    runs = find_runs(word_codes(words))
    start, length, period = runs.T
    doc = words.doc[start] if len(start) else start
    offsets = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
    columns = [pa.array(start - words.first[doc]), pa.array(length), pa.array(period)]
    kept = ~covered(len(words.start), start + period, start + length)
    return {
        "n_words": pa.array(words.count),
        "runs": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
        "collapsed": joined_words(words, kept),
    }


def collapse_runs(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``runs`` (start and length in words, period; by start, then period) and ``collapsed`` to every document.

    ``collapsed`` holds the words outside runs and the first period of each run, joined by single spaces.  Words are
    runs of anything but ASCII white space.  A null, empty or blank text has no words, no runs and an empty
    ``collapsed``.  Repeated rows are searched alone, an empty table stays empty, and input columns named like a result
    are replaced.
    """
    return map_texts(documents, text, measure, f"n_words long, runs {RUNS}, collapsed string", keep)


def run_report(documents: DataFrame, text: str = "text") -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text, per ``doc_id``.

    Of equally long runs the first one counts as longest, then the one of the smallest period; without a run its columns
    are null.
    """
    found = collapse_runs(documents, text, keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
