"""Quality votes: held-out accuracy on made-up texts, and votes against a plain search for neighbours."""

import random

import numpy as np
import pyarrow as pa

from eventledger.llm import quality_votes
from tests.llm.rows import by_id, frame, odd_texts, prose


def junk(seed):
    """Filler of several kinds (made up for the test)."""
    words = prose(seed, 80).split()
    kind = seed % 4
    if kind == 0:
        return " ".join(w for w in words[:12] for _ in range(9))
    return " ".join({1: w.upper() + "!!", 2: w + "***", 3: w + " |"}[kind] for w in words)


def labelled(spark, count=400):
    texts = [prose(i, random.Random(i).randrange(30, 200)) if i % 3 else junk(i // 3) for i in range(count)]
    return frame(spark, texts), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(count)], "doc_id long, quality int")


def test_held_out_documents_are_told_apart(spark, tmp_path):
    documents, labels = labelled(spark)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = quality_votes.document_quality_votes(spark, str(tmp_path)).collect()
    unseen = [r for r in rows if r["held_out"]]
    assert len(rows) == 400 and 40 < len(unseen) < 120
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in unseen]) > 0.95


def test_votes_equal_a_plain_search():
    texts = [prose(i, 60) if i % 2 else junk(i) for i in range(60)]
    counts = np.concatenate(list(quality_votes.term_counts(pa.array(texts))))
    voters = quality_votes.Voters(counts, np.arange(60) % 2)
    asked = [prose(100, 70), junk(101), ""]
    latent = voters._latent(voters._weighted(np.concatenate(list(quality_votes.term_counts(pa.array(asked))))))
    for vector, score in zip(latent, voters.score(pa.array(asked)), strict=True):
        ranked = sorted(((max(float(vector @ v), 0), i % 2) for i, v in enumerate(voters.vectors)), reverse=True)[: quality_votes.NEIGHBOURS]
        assert abs(score - sum(c**4 * y for c, y in ranked) / sum(c**4 for c, _ in ranked)) < 1e-4


def test_leading_axes_are_those_of_the_decomposition():
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(80, 5)) * [9, 7, 5, 3, 2]) @ rng.normal(size=(5, 40)) + rng.normal(size=(80, 40)) * 0.01
    axes = quality_votes.leading_axes(matrix.astype(np.float32), 5)
    _, _, exact = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(np.abs(np.sum(axes.T * exact[:5], 1)), 1, atol=1e-3)


def test_odd_rows_and_missing_labels(spark):
    documents, labels = labelled(spark, 120)
    odd_labels = labels.union(spark.createDataFrame([(None, 1), (3, None), (5, 0), (9999, 1)], labels.schema))
    voters = quality_votes.fit(documents, odd_labels, 50)
    assert 0 < len(voters.labels) <= 50
    got = by_id(quality_votes.score_quality(frame(spark, odd_texts()).withColumnRenamed("lang", "score").withColumnRenamed("source", "predicted"), voters))
    assert abs(got[0]["score"] - got[1]["score"]) < 1e-4 and abs(got[7]["score"] - got[8]["score"]) < 1e-4
    assert got[7]["predicted"] == 1
    assert quality_votes.score_quality(frame(spark, []), voters).count() == 0
    unlabelled = quality_votes.fit(documents, labels.limit(0))
    assert {r["score"] for r in quality_votes.score_quality(documents, unlabelled).collect()} == {0.5}
