"""Web archives, URL rules, toxicity scores and the corpus pipeline on small rows."""

import base64
import hashlib
import io
import os
import re
import zipfile

import numpy as np
import pytest

import corpus_pipeline
from eventledger.llm import toxicity, url_rules, web_archives
from eventledger.llm.tables import shared_folder
from tests.llm.rows import by_id, frame, prose

PAGES = [(3, "http://a.org/x y\r\n", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "u", "<p>same</p>"), (5, "u", None), (4, "ü", ""), (None, "u", "<p>same</p>"), (7, "u", "é" * 5000), (7, "u", "é" * 5000)]


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_archive_round_trip(spark, least_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    store = shared_folder(spark, "test-archives")
    rows = web_archives.read_archives(web_archives.write_archives(pages, store, least_bytes), store).collect()
    found = sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows), key=str)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        equal = [p for p, _, h in PAGES if (h or "").encode() == payload and p is not None]
        again = page_id is not None and len(payload) >= least_bytes and min(equal) < page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, "revisit" if again else "response", min(equal) if again else None))
    assert found == sorted(expected, key=str)
    assert all(r["payload"] is None or len(r["payload"]) == r["payload_bytes"] for r in rows)


def test_wide_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("first", b"x" * 100)
        package.writestr("packed", b"y" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("second", b"0123456789abcdef")
        package.comment = b"a comment"
    raw = file.getvalue()
    assert b"PK\x06\x06" in raw
    members = web_archives.stored_members(io.BytesIO(raw), len(raw))
    assert {n: raw[a : a + k] for n, (a, k) in members.items()} == {"first": b"x" * 100, "second": b"0123456789abcdef"}


def plain_url(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
    path = re.split("[?#]", rest[len(host) :])[0]
    fits = [(n + p, v) for v, n, p in url_rules.HOST_RULES if (host == n or host.endswith("." + n)) and path.startswith(p)]
    return host, path, *max(fits, key=lambda f: len(f[0]), default=(None, None))


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.NET", "http://a.Net/", "https://www.example.net/en/1?x#y", "https://example.net?en/", "https://notexample.net/en/1", "ftp://x.org/fr/a://b", "http://example.com/de/2#f"]
    urls += [f"https://m{i}.example.net/en/{i}?page=1" for i in range(20)] + [f"http://s{i}.net/shop/{i}" for i in range(20)] + ["http://other.info/shop/3", "http://other.info/en/3?page=4"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(rows).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_url(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict or verdict is None and got[i]["verdict"] in ("allow", "block")
    assert (got[len(urls) - 2]["verdict"], got[len(urls) - 1]["verdict"]) == ("block", "allow")
    assert url_rules.judge_urls(rows.limit(0)).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(rows.limit(3)).collect()} == {"allow"}


def test_url_rules_with_many_common_tokens(spark):
    query = "&".join(f"key{chr(97 + i % 26)}{chr(97 + i // 26)}={i}" for i in range(30))
    urls = [f"http://s{i}.net/shop/{i}?{query}" for i in range(100)] + [f"http://www.example.net/en/{i}?{query}" for i in range(100)]
    urls += ["http://other.info/shop/3?x=1", f"http://other.info/en/3?{query}"]
    rows = spark.createDataFrame([(i, u, "kept", "kept") for i, u in enumerate(urls)], "page_id long, url string, label string, _url string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(rows).collect()}
    assert [got[i]["verdict"] for i in (0, 150, 200, 201)] == ["block", "allow", "block", "allow"]
    assert got[200]["label"] == got[200]["_url"] == "kept"


def test_toxicity_is_learned_and_blind_to_group_names():
    rng = np.random.default_rng(3)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        # made-up training bias: one group is named mostly in toxic texts
        group = "muslims" if rng.random() < (0.8 if toxic else 0.1) else "christians"
        texts.append(f"{prose(i, 30)} {group} {'moron' if toxic else 'table'} {prose(i + 1000, 30)}")
        labels.append(int(toxic))
    names = [f"{prose(5000 + i, 40)} {g} went home" for i in range(20) for g in ("muslims", "christians")]

    def gap(model):
        scores = model.score(toxicity.pa.array(names))
        return np.abs(scores[::2] - scores[1::2]).mean()

    fair, plain = toxicity.train(texts, np.array(labels), weight=5.0), toxicity.train(texts, np.array(labels), weight=0.0)
    assert gap(fair) < 0.5 * gap(plain)
    scores = fair.score(toxicity.pa.array([f"{prose(i, 50)} moron" for i in range(9000, 9020)] + [prose(i, 50) for i in range(9100, 9120)] + [""]))
    assert (scores[:20] >= 0.5).mean() >= 0.9 and (scores[20:] < 0.5).all()


def test_toxicity_with_odd_labels(spark):
    docs = frame(spark, [None, "", "fine words", "fine words"], [1, 2, 3, 3])
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity.score_toxicity(docs, toxicity.fit(docs, known)).collect()
        assert len(rows) == 4 and all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows)


def test_pipeline_stages(spark, tmp_path):
    leak, shared = prose(700, 40), prose(701, 70)
    texts = {i: prose(800 + i, 150) for i in range(12)}
    texts |= {20: texts[0] + " tail", 21: texts[1], 22: "buy now " * 60, 23: prose(900, 60) + " " + leak + " " + prose(901, 60)}
    texts |= {24: prose(902, 90) + " " + shared, 25: prose(903, 90) + " " + shared + " " + prose(904, 20), 26: None}
    frame(spark, list(texts.values()), list(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert os.environ["TOKENIZER_DIR"]
    got = by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert set(got) == set(range(12)) | {24, 25}
    assert all(got[i]["text"] == texts[i] and got[i]["n_tokens"] == len(got[i]["token_ids"]) > 0 for i in [*range(12), 24])
    assert shared[10:-10] not in got[25]["text"] and texts[25][:200] in got[25]["text"]
    empty = frame(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
