"""Small made-up documents for tests: nulls, empty and long texts, repeated rows, and a clashing extra column."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{'é' if rng.random() < 0.1 else ''}{'.' if rng.random() < 0.1 else ''}" for _ in range(words))


def edited(text: str, seed: int, share: float) -> str:
    rng = random.Random(seed)
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split(" "))


def odd_texts() -> list[str | None]:
    base = prose(1, 120)
    return [None, "", " ", "\n\n", "one", "one two", "a  b   c ", base, base, base.upper(), base + "\n" + base, prose(2, 6000), "é" * 80, "\x00 \x1f", "日本語 テキスト"]


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "made", 0) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}
