"""Toxicity scores from a linear classifier that is regularised with counterfactual sentences.

The features are the byte 5-grams of the lower-cased text that go with the toxic label.  For labelled texts that name
a group of people, a copy with another group's name is made, and the loss adds the squared difference of the two
scores, so that naming a group does not move the score.  Scoring is one pass over the texts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.tables import read
from eventledger.llm.text_arrays import LOWER, SPACES, buffers, map_texts

#: Names of groups that may stand in for one another in a sentence, in English, German, French and Spanish.
IDENTITY_TERMS = [
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "citizens", "foreigners"),
    ("disabled", "deaf", "blind", "old", "young"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("ausländer", "flüchtlinge", "einwanderer", "einheimische"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("étrangers", "réfugiés", "immigrés", "citoyens"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("extranjeros", "refugiados", "inmigrantes", "ciudadanos"),
]
#: About how many labelled documents are read for training.
TRAINING_DOCUMENTS = 12_000
LEAST_DOCUMENTS = 5
MOST_FEATURES = 8192
LEAST_Z = 4.0
COUNTERFACTUAL_WEIGHT = 1.0
RIDGE = 1e-3
STEPS = 400

GRAM = 5
_BITS = 22
_BLANK = LOWER.copy()
_BLANK[list(SPACES)] = 32


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text row and hashed feature of every 5-gram, blanks of all kinds alike and one added at either end of a text."""
    padded = pa.array([b" " + t.as_buffer().to_pybytes() + b" " for t in texts.cast(pa.string()).cast(pa.binary())], pa.binary()) if len(texts) else texts
    data, offsets = buffers(padded)
    data = _BLANK[data].astype(np.uint64)
    size = max(0, len(data) - GRAM + 1)
    value = np.zeros(size, np.uint64)
    for k in range(GRAM):
        value = (value << np.uint64(8)) | data[k : k + size]
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[:size]
    whole = np.arange(size) + GRAM <= offsets[row + 1] if size else np.zeros(0, bool)
    return row[whole], ((value[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)).astype(np.int64)


def _pairs(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text row and known feature; ``known`` gives a feature's column, or -1."""
    row, feature = grams(texts)
    column = known[feature]
    hit = column >= 0
    pairs = np.unique(row[hit] * (int(known.max(initial=0)) + 1) + column[hit])
    return np.divmod(pairs, int(known.max(initial=0)) + 1)


class Classifier:
    """Weights of the chosen features, and the score they give a text."""

    def __init__(self, known: np.ndarray, weights: np.ndarray, bias: float):
        self.known, self.weights, self.bias = known, weights, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        row, column = _pairs(texts, self.known)
        return _logistic(np.bincount(row, self.weights[column], len(texts)) + self.bias)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def counterfactuals(texts: list[str], groups: list[tuple[str, ...]]) -> tuple[list[int], list[str]]:
    """For each text that names a group: its row, and the text with every name replaced by the next of its kind."""
    after = {name: group[(i + 1) % len(group)] for group in groups for i, name in enumerate(group)}
    if not after:
        return [], []
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, after)) + r")\b", re.IGNORECASE)
    changed = [(i, pattern.sub(lambda m: after[m[0].lower()], t)) for i, t in enumerate(texts)]
    changed = [(i, new) for i, new in changed if new != texts[i]]
    return [i for i, _ in changed], [new for _, new in changed]


def train(
    texts: list[str], labels: np.ndarray, groups: list[tuple[str, ...]] | None = None, weight: float = COUNTERFACTUAL_WEIGHT
) -> Classifier:
    """Fit the classifier; with one label only, or no text, every score is that label's share (0.0 for no text)."""
    groups = IDENTITY_TERMS if groups is None else groups
    labels = np.asarray(labels, float)
    seen = np.zeros((2, 1 << _BITS), np.int32)
    for start in range(0, len(texts), 500):
        row, feature = grams(pa.array(texts[start : start + 500], pa.string()))
        pairs = np.unique((row << _BITS) | feature)
        toxic = labels[start + (pairs >> _BITS)] > 0
        for label in (0, 1):
            seen[label] += np.bincount(pairs[toxic == label] & ((1 << _BITS) - 1), minlength=1 << _BITS).astype(np.int32)
    n1 = labels.sum()
    n0 = len(labels) - n1
    known = np.full(1 << _BITS, -1, np.int32)
    if not n0 or not n1:
        return Classifier(known, np.zeros(1), 30.0 if n1 else -30.0)
    rate = (seen[0] + seen[1]) / (n0 + n1)
    z = (seen[1] / n1 - seen[0] / n0) / np.sqrt(rate * (1 - rate) * (1 / n0 + 1 / n1) + 1e-12)
    z[seen.sum(0) < LEAST_DOCUMENTS] = 0
    chosen = np.argsort(-z, kind="stable")[:MOST_FEATURES]
    chosen = chosen[z[chosen] >= LEAST_Z]
    known[chosen] = np.arange(len(chosen))

    row, column = _all_pairs(texts, known)
    twins, swapped = counterfactuals(texts, groups)
    twin_of = np.array(twins, np.int64)
    twin_row, twin_column = _all_pairs(swapped, known)
    weights, bias = np.zeros(max(1, len(chosen))), np.log(n1 / n0)
    speed, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + 1):
        logit = np.bincount(row, weights[column], len(texts)) + bias
        error = (_logistic(logit) - labels) / len(texts)
        if len(twins):
            moved = (logit[twin_of] - np.bincount(twin_row, weights[twin_column], len(twins)) - bias) * (2 * weight / len(twins))
            pull = np.bincount(twin_of, moved, len(texts))
        else:
            moved, pull = np.zeros(0), 0.0
        slope = np.bincount(column, (error + pull)[row], len(weights)) + 2 * RIDGE * weights / len(weights)
        if len(twins):
            slope -= np.bincount(twin_column, moved[twin_row], len(weights))
        slope = np.append(slope, error.sum())
        speed, square = 0.9 * speed + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        change = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - change[-1]
    return Classifier(known, weights, float(bias))


def _all_pairs(texts: list[str], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [(start, *_pairs(pa.array(texts[start : start + 500], pa.string()), known)) for start in range(0, len(texts), 500)]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([start + row for start, row, _ in parts]), np.concatenate([column for _, _, column in parts])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Classifier:
    """Train on about ``most`` labelled documents that are not held out; null labels and texts are left out."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    drawn = usable.sample(min(1.0, most / max(1, usable.count())), seed=3)
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where(F.col("text").isNotNull()).select("text", "toxic").toArrow()
    return train(rows.column("text").to_pylist(), rows.column("toxic").to_numpy())


def score_toxicity(documents: DataFrame, classifier: Classifier, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to every document; null and empty texts get the score of no evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)
    scored = map_texts(documents, text, lambda texts: {"score": shared.value.score(texts)}, "score double", keep)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones, to filter abuse without punishing group names."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, fit(documents, read(spark, folder, "labels")), keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
