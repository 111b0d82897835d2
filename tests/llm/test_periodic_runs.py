"""Periodic runs against a search by definition."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from eventledger.llm import periodic_runs
from tests.llm.rows import by_id, frame, odd_texts, prose


def plain_runs(words):
    """Every maximal stretch of each period, without those that have a smaller one."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + q - start
                if length >= max(12, 2 * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted((s, length, q) for (s, length), q in found.items())


def plain_collapse(words, runs):
    dropped = {k for s, length, q in runs for k in range(s + q, s + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def looping_words(rng):
    """Random words over a small vocabulary with nested loops (made up for the test)."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        phrase = [rng.choice("abc" if rng.random() < 0.6 else "abcdefgh") for _ in range(rng.randrange(1, 40))]
        if rng.random() < 0.3:
            phrase = phrase * rng.randrange(1, 5) + [rng.choice("abx")]
        words += phrase * rng.randrange(1, 7) + phrase[: rng.randrange(len(phrase) + 1)]
    return words


def test_runs_equal_the_definition():
    rng = random.Random(5)
    texts = [" ".join(looping_words(rng)) for _ in range(600)]
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [" ".join(fibonacci[-1]), " ".join("a" * 700), " ".join("a" * 90 + "b" + "a" * 200 + "b" + "a" * 90), " ".join(("a" * 30 + "b") * 20)]
    got = periodic_runs.measure(pa.array(texts))
    for text, runs, collapsed in zip(texts, got["runs"].to_pylist(), got["collapsed"].to_pylist(), strict=True):
        words = text.split()
        wanted = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in runs] == wanted
        assert collapsed == plain_collapse(words, wanted)


def test_pairs_are_read_in_blocks(monkeypatch):
    rng = random.Random(6)
    texts = pa.array([" ".join(looping_words(rng)) for _ in range(50)])
    whole = periodic_runs.measure(texts)["runs"]
    monkeypatch.setattr(periodic_runs, "_PAIRS_AT_ONCE", 7)
    assert periodic_runs.measure(texts)["runs"].equals(whole)


def test_a_long_text_of_one_word():
    runs = periodic_runs.find_runs(np.zeros(300_000, np.int64))
    assert runs.tolist() == [[0, 300_000, 1]]


def test_report(spark):
    loop = "one two  three\n" * 5
    texts = [*odd_texts(), loop + prose(9, 30) + " é" * 12 + " end", loop + "x " + "a b c d e " * 3]
    got = by_id(periodic_runs.run_report(frame(spark, texts)))
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words) if len(words) < 1000 else []
        row = got[i]
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        assert row["n_runs"] == len(runs)
        assert (row["start"], row["length"], row["period"]) == (best or (None,) * 3)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if best else None)
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(plain_collapse(words, runs).encode()).hexdigest()
    assert got[len(texts) - 1]["start"] == 0 and got[len(texts) - 1]["n_runs"] == 2


def test_odd_tables(spark):
    assert periodic_runs.run_report(frame(spark, [])).count() == 0
    clashing = frame(spark, ["a " * 20, None]).withColumnRenamed("lang", "runs").withColumnRenamed("source", "n_words")
    got = by_id(periodic_runs.collapse_runs(clashing))
    assert got[0]["collapsed"] == "a" and got[0]["n_words"] == 20 and got[1]["runs"] == [] and got[1]["collapsed"] == ""
