"""Repeated passages, near-duplicate groups and benchmark leaks against brute force on small rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventledger.llm import contamination, near_duplicates, repeated_passages
from tests.llm.rows import by_id, edited, frame, odd_texts, prose


def plain_repeats(texts, length):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    first, out = {}, {}
    for i in sorted(raw):
        for k in range(len(raw[i]) - length + 1):
            first.setdefault(raw[i][k : k + length], i)
    for i, b in raw.items():
        gone = np.zeros(len(b) + 2, bool)
        for k in range(len(b) - length + 1):
            if first[b[k : k + length]] < i:
                gone[k + 1 : k + 1 + length] = True
        kept = np.frombuffer(b, np.uint8)[~gone[1:-1]].tobytes()
        out[i] = (len(b), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return out


def passages():
    shared = prose(40, 60)
    texts = odd_texts() + [prose(50 + i, 40) + " " + shared[i % 7 :] + " " + prose(90 + i, 30) for i in range(60)]
    return texts + [shared[:49], shared[:50], shared[:51], "ab" * 200, "ab" * 150 + "c", "ü" * 60]


@pytest.mark.parametrize(("length", "range_bytes"), [(50, 16 << 20), (50, 2000), (120, 5000)])
def test_repeated_passages(spark, length, range_bytes):
    texts = passages()
    shape = repeated_passages.Shape(length)
    if range_bytes == 2000:  # one suffix fills several ranges here
        docs = frame(spark, texts).where("text is not null").select("doc_id", "text")
        cuts = repeated_passages.sample_splitters(docs, 60, len(texts), shape)
        assert len(np.unique(cuts)) < len(cuts)
    got = by_id(repeated_passages.remove_repeats(frame(spark, texts), length, range_bytes))
    for i, expected in plain_repeats(dict(enumerate(texts)), length).items():
        assert tuple(got[i][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) == expected


def test_long_texts_and_ids_in_even_steps_are_spread(spark):
    texts = [prose(i, 9000, 10**6) for i in range(24)]
    texts[20] = texts[3][500:900] + texts[20]
    rows = frame(spark, texts, [1024 * i for i in range(24)]).withColumnRenamed("source", "doc_group")
    shape = repeated_passages.Shape(50)
    cuts = repeated_passages.sample_splitters(rows, 20, len(texts), shape, sum(map(len, texts)))
    assert len(np.unique(cuts)) == 19
    ids = np.arange(10_000, dtype=np.int64) * 1024 - 5000
    groups = repeated_passages.group_of(ids, 1024)
    assert np.bincount(groups, minlength=1024).max() < 40
    same = spark.createDataFrame([(int(i),) for i in ids[::50]], "i long").select(repeated_passages.group_column(F.col("i"), 1024)).collect()
    assert [r[0] for r in same] == groups[::50].tolist()
    got = by_id(repeated_passages.remove_repeats(rows, 50, 100_000))
    assert {i: r["n_removed"] for i, r in got.items() if r["n_removed"]} == {1024 * 20: len(texts[3][500:900].encode())}
    assert got[0]["doc_group"] == "made"


def test_cut_text_keeps_whole_characters_and_columns(spark):
    shared = "ü" * 30 + prose(41, 30)
    rows = frame(spark, [shared, "x" + shared + " end é", None], [1, 2, None])
    got = by_id(repeated_passages.remove_repeats(rows, cut_text=True))
    assert got[1]["text"] == shared and got[2]["text"] == "x end é" and got[None]["text"] is None and got[2]["lang"] == "en"


def test_no_passages_in_empty_table(spark):
    assert repeated_passages.remove_repeats(frame(spark, [])).count() == 0


def plain_groups(texts, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, one in enumerate(sets):
        for k in range(i):
            common = len(one & sets[k])
            if common and 100 * common >= percent * len(one | sets[k]):
                a, b = sorted((find(i), find(k)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, width, percent):
    base, other = prose(60, 200), prose(61, 90)
    texts = odd_texts() + ["ONE", "two one", "one  two"] + [edited(base, i, 0.002 * (i % 12)) for i in range(60)] + [edited(other, i, 0.02) for i in range(12)] + [other] * 3
    got = by_id(near_duplicates.near_duplicates(frame(spark, texts), width, percent / 100))
    for i, (size, component) in plain_groups(texts, width, percent).items():
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (size, component, component == i)


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0
    rows = near_duplicates.near_duplicates(frame(spark, ["a b c", "a b c"], [None, 4])).collect()
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in rows} == {(None, None, True), (4, 4, True)}


def test_estimates_follow_the_true_similarity():
    random = np.random.default_rng(1)
    keys = random.integers(0, 2**63, 3000, dtype=np.uint64)
    for common in (300, 700, 950):
        one, two = keys[:1000], keys[1000 - common : 2000 - common]
        registers = near_duplicates.set_sketches(np.concatenate([one, two]), np.array([0, 1000, 2000]))
        found = near_duplicates.estimate_similarity(registers[:1], registers[1:], np.array([1000]), np.array([1000]))[0]
        assert abs(found - common / (2000 - common)) < 0.15


def test_sketches_merge():
    keys = np.random.default_rng(2).integers(0, 2**63, 500, dtype=np.uint64)
    parts = near_duplicates.set_sketches(keys, np.array([0, 200, 500]))
    assert (parts.max(axis=0) == near_duplicates.set_sketches(keys, np.array([0, 500]))[0]).all()


def test_leaks_are_found_with_edits(spark):
    items = [prose(200 + i, 15 + 3 * i) for i in range(12)]
    texts = odd_texts() + [prose(300 + i, 80) + " " + edited(items[i % 12], i, 0.05 * (i % 3)) + " " + prose(400 + i, 50) for i in range(36)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in contamination.find_leaks(frame(spark, texts), benchmark).collect()}
    start, missed = len(odd_texts()), 0
    for i in range(36):
        words = items[i % 12].split(" ")
        changed = sum(a != b for a, b in zip(words, edited(items[i % 12], i, 0.05 * (i % 3)).split(" "), strict=True))
        if changed <= int(len(words) * contamination.EDIT_SHARE):
            missed += found.pop((start + i, i % 12), None) != changed
        else:
            found.pop((start + i, i % 12), None)
    assert missed <= 1 and not found
    clean = contamination.drop_leaks(frame(spark, texts), benchmark)
    assert clean.columns == frame(spark, []).columns and {r["doc_id"] for r in clean.collect()} >= set(range(start))
    assert contamination.find_leaks(frame(spark, []), benchmark).count() == 0
    assert contamination.find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_long_items_are_found_with_edits():
    random = np.random.default_rng(4)
    items = [prose(500 + i, 100 * (1 + i % 5), 10**6) for i in range(40)]
    texts = []
    for i, item in enumerate(items):
        words = item.split(" ")
        for at in sorted(random.choice(len(words), int(len(words) * contamination.EDIT_SHARE), replace=False), reverse=True):
            words[at : at + 1] = [[], ["new"], [words[at], "new"]][at % 3]
        texts.append(" ".join([prose(600 + i, 70), *words, prose(700 + i, 70)]))
    doc, item, _, first = contamination.Benchmark(list(range(40)), items).search(contamination.pa.array(texts + items))
    found = {(d, i): at for d, i, at in zip(doc, item, first, strict=True)}
    assert all(d % 40 == i for d, i in found) and sum(d >= 40 for d, _ in found) == 40 and sum(d < 40 for d, _ in found) >= 39
    assert all(abs(at - (70 if d < 40 else 0)) <= 2 for (d, _), at in found.items())


@pytest.mark.parametrize("similarity", [0.5, 0.6, 0.7, 0.8, 0.85, 0.95])
def test_pairs_at_the_limit_share_a_band(similarity):
    random = np.random.default_rng(5)
    one = random.integers(0, 2**16, (20_000, near_duplicates.REGISTERS), dtype=np.uint16)
    two = np.where(random.random(one.shape) < similarity, one, one + np.uint16(1))
    width = near_duplicates.band_rows(similarity)
    shared = (near_duplicates._bands(one, width) == near_duplicates._bands(two, width)).any(axis=1)
    assert (~shared).sum() <= 8  # two are expected at most


def test_short_items_are_found_word_for_word(spark):
    texts = ["Who wrote Hamlet and who wrote hamlet", "who wrote", "hamlet who", "who wrote a hamlet", "Yes", None]
    items = spark.createDataFrame([(1, "who wrote hamlet"), (2, "yes"), (3, "YES"), (4, ""), (5, "hamlet")], "item_id long, text string")
    found = sorted(tuple(r) for r in contamination.find_leaks(frame(spark, texts), items).collect())
    assert found == [(0, 1, 0, 0), (0, 5, 0, 2), (2, 5, 0, 0), (3, 5, 0, 3), (4, 2, 0, 0), (4, 3, 0, 0)]
    assert contamination.drop_leaks(frame(spark, texts), items).count() == 6
    assert {r["doc_id"] for r in contamination.drop_leaks(frame(spark, texts), items, phrases=True).collect()} == {1, 5}
