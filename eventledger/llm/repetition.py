"""Quality rules on repetition: how much of a text lies inside n-grams and lines that it repeats.

Rolling hashes of several n-gram lengths mark the duplicated n-grams of each text; the rules compare the
characters that their second and later occurrences cover, and those of repeated lines and of symbols, with the
limits below.  First occurrences don't count, so a clean text that quotes itself once is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.tables import read
from eventledger.llm.text_arrays import Words, byte_set, covered, map_texts, mix, per_text, repeated, span_hashes

#: Largest share of a text's word characters that n-grams of so many words may cover where they repeat earlier ones.
NGRAM_LIMITS = {3: 0.50, 5: 0.35, 8: 0.30}
LINE_CHARS_LIMIT = 0.30
LINES_LIMIT = 0.50
SYMBOLS_PER_WORD_LIMIT = 0.10
LEAST_WORDS = 20
BASE_WINDOW = 8
BASE_PERCENT = 30

SYMBOLS = byte_set(b"#*$%&|<>")
SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, dup_line_chars long,
    n_lines long, dup_3gram_chars long, dup_5gram_chars long, dup_8gram_chars long"""


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of one slice of texts."""
    words = Words(texts)
    characters = words.inside & ((words.data & 0xC0) != 0x80)
    before = np.concatenate(([0], np.cumsum(characters)))
    length = before[words.end] - before[words.start]
    out = {"n_words": words.count, "word_chars": per_text(characters, words.offsets), "n_symbols": per_text(SYMBOLS[words.data], words.offsets)}

    hashes = words.hashes()
    for n in NGRAM_LIMITS:
        at, keys = words.windows(hashes, n)
        every, later = (at[x] for x in repeated(mix(keys + words.doc[at].astype(np.uint64))))
        out[f"dup_{n}gram_chars"] = per_text(np.where(covered(len(hashes), later, later + n), length, 0), words.first)
        if n == BASE_WINDOW:
            out["n_repeat_words"] = per_text(covered(len(hashes), every, every + n), words.first)

    cut = np.union1d(words.offsets, np.flatnonzero(words.data == 10) + 1)
    start = cut[:-1]
    end = cut[1:] - (words.data[cut[1:] - 1] == 10)
    has_word = np.searchsorted(words.start, cut[1:]) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    doc = np.searchsorted(words.offsets, start, "right") - 1
    keys = mix(span_hashes(words.data, start, end) + doc.astype(np.uint64))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    lines = np.searchsorted(doc, np.arange(len(texts) + 1))
    out["n_lines"] = np.diff(lines)
    out["n_dup_lines"] = per_text(later, lines)
    out["dup_line_chars"] = per_text(np.where(later, before[end] - before[start], 0), lines)
    return out


def repetition_rules(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add repetition counts, ``base_failed`` and the verdict ``kept`` to every document.

    A null text counts as empty: zero words, so it fails the base rule.  Repeated rows are judged alone, an empty
    table stays empty, and input columns named like a result are replaced.
    """
    counts = map_texts(documents, text, measure, SCHEMA, keep)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > BASE_PERCENT * F.col("n_words"))
    rejected = (
        (F.col("dup_line_chars") > LINE_CHARS_LIMIT * F.col("word_chars"))
        | (F.col("n_dup_lines") > LINES_LIMIT * F.col("n_lines"))
        | (F.col("n_symbols") > SYMBOLS_PER_WORD_LIMIT * F.col("n_words"))
    )
    for n, most in NGRAM_LIMITS.items():
        rejected |= F.col(f"dup_{n}gram_chars") > most * F.col("word_chars")
    kept = [c for c in counts.columns if c not in ("base_failed", "kept")]
    return counts.select(*[F.col(f"`{c}`") for c in kept], base_failed.alias("base_failed")).withColumn("kept", ~F.col("base_failed") & ~rejected)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict of every document, to drop boilerplate and generated filler before training."""
    return repetition_rules(read(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
