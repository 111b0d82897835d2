"""Vector codes against plain k-means over integers."""

import hashlib
import math

import numpy as np

from eventledger.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    vectors = [[math.floor(4096 * float(np.float32(x))) for x in r[1]] for r in kept]
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[cut[e][p] for e in range(min(entries, len(cut)))] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(x) // len(x) for x in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    total = {}
    for r, f in zip(kept, found):
        total[r[2]] = total.get(r[2], 0) + sum(d for d, _ in f)
    return [(r[0], "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), total[r[2]], digest) for r, f in zip(kept, found)]


def vectors(count, seed=1, dimension=64):
    """Clustered vectors with repeats and ties (made up for the test)."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.2, (7, dimension))
    made = centres[rng.integers(0, 7, count)] + rng.normal(0, 0.05, (count, dimension))
    made[::9] = np.round(made[::9], 1)
    made[5::11] = made[count // 2]
    return [(i, [float(np.float32(x)) for x in v], None if i % 13 == 0 else i % 4) for i, v in enumerate(made)]


def store(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    return [tuple(r) for r in vector_codes.embedding_codes(spark, str(tmp_path)).orderBy("vec_id", "code").collect()]


def test_codes_equal_plain_rounds(spark, tmp_path):
    rows = vectors(400)
    rows[0] = (0, None, 1)
    rows[1] = (1, [None, *rows[1][1][1:]], 1)
    rows[2] = (2, [float("nan"), *rows[2][1][1:]], 1)
    rows[4] = (4, [float("inf"), *rows[4][1][1:]], 1)
    rows += [rows[7], rows[8], (9, rows[30][1], 3)]
    assert store(spark, tmp_path, rows) == sorted(plain_codes(rows))


def test_few_and_no_vectors(spark, tmp_path):
    rows = vectors(3)
    assert store(spark, tmp_path, rows) == plain_codes(rows)
    assert store(spark, tmp_path / "none", []) == []
    assert store(spark, tmp_path / "null", [(1, None, 2)]) == []


def test_labels_by_shuffle_and_broadcast(spark, tmp_path, monkeypatch):
    rows = vectors(300)
    rows = [(i, v, 7 if i % 2 else i) for i, v, _ in rows]
    monkeypatch.setattr(vector_codes, "HOT_SHARE", 0.2)
    assert store(spark, tmp_path, rows) == plain_codes(rows)


def test_tree_finds_the_lowest_of_the_nearest():
    rng = np.random.default_rng(4)
    for size, entries in ((3, 16), (400, 16), (3, 256), (1000, 200)):
        book = rng.integers(-size, size, (entries, 8))
        book[1::7] = book[0]
        asked = np.concatenate([rng.integers(-size, size, (500, 8)), book])
        far = ((asked[:, None] - book[None]) ** 2).sum(2)
        index, best = vector_codes.Codebook(book).nearest(asked)
        assert (index == far.argmin(1)).all() and (best == far.min(1)).all()


def test_tree_leaves_subtrees_out(monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(-(10**5), 10**5, (16, 8))
    book = np.concatenate([centres + rng.integers(-50, 50, (16, 8)) for _ in range(16)])
    codebook, compared = vector_codes.Codebook(book), []
    plain = vector_codes.squared
    monkeypatch.setattr(vector_codes, "squared", lambda a, b: compared.append(len(a)) or plain(a, b))
    codebook.nearest(book)
    assert sum(compared) < len(book) * len(book) / 2
