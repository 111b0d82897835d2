"""Laws and plain-Python comparisons for gates, keys, reconciliation, sketches, inspection and payloads."""

import base64
import collections
import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest

from eventledger.functions.jsonfn import parse_bytes_strict
from eventledger.plans import advisories, gates, messages, ordering, routing, writes
from tests.test_brute_force import load, lookup, message_id, norm_headers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def seq_of(row):
    s = row["stream_sequence"]
    return s if s is not None and s >= 0 else None


def key_of(row, h):
    data = row["data"] or b""
    size = lookup(h, "Nats-Msg-Size")
    omitted = len(data) == 0 and size is not None and size.strip().lstrip("+-").isdigit() and int(size.strip()) >= 0
    if row["stream"] is not None and seq_of(row) is not None:
        return f"stream-sequence:{row['stream']}:{seq_of(row)}"
    mid = message_id(h)
    if mid is not None:
        return f"message-id:{mid}"
    return None if omitted else f"payload-sha256:{row['subject']}:{hashlib.sha256(data).hexdigest()}"


def test_dead_letter_split_and_delivery_report_laws(spark, folder):
    dl = {r["arrival"]: r.asDict() for r in gates.dead_letter_split(spark, folder).collect()}
    sig = {r["arrival"]: r["reason"] for r in gates.signature_verification(spark, folder).collect()}
    size = {r["arrival"]: r["violations"] for r in gates.size_policy_gate(spark, folder).collect()}
    content = {r["arrival"]: r["reasons"] for r in gates.content_policy_gate(spark, folder).collect()}
    ctx = {r["arrival"]: r["reason"] for r in messages.context_validation(spark, folder).collect()}
    rows = load(folder)
    stream_of = {r["arrival"]: r["stream"] for r in rows}
    for r in rows:
        a = r["arrival"]
        if ctx[a] is not None:
            want = ("context", "context_invalid")
        elif sig[a] is not None:
            want = ("authenticity", sig[a])
        elif size[a]:
            want = ("size", size[a][0])
        elif content[a]:
            want = ("content", content[a][0])
        else:
            want = None
        if want is None:
            assert a not in dl
        else:
            g = dl[a]
            assert (g["stage"], g["reason"]) == want
            data = r["data"] or b""
            assert g["payload_base64"] == (base64.b64encode(data).decode() if data else None)
            assert g["idempotency_key"] == key_of(r, norm_headers(r["headers"]))
    report = collections.defaultdict(dict)
    for x in gates.delivery_report(spark, folder).collect():
        report[x["stream"]][x["metric"]] = x["value"]
    for s, m in report.items():
        n = sum(1 for r in rows if r["stream"] == s)
        dead = sum(1 for a, g in dl.items() if stream_of[a] == s)
        assert m["fetched"] == n and m["dead_lettered"] == dead and m["accepted"] == n - dead
        assert m["passed.content"] == m["accepted"]
        assert m["passed.context"] + m["rejected.context"] == n
        assert len(m) == 11


def test_duplicate_resolution(spark, folder):
    stored = pq.read_table(os.path.join(folder, "stored_events.parquet")).to_pylist()
    existing = {f"stream-sequence:{s['stream_name']}:{s['stream_sequence']}" for s in stored if s["stream_name"] is not None and s["stream_sequence"] is not None}
    got = {r["arrival"]: (r["idempotency_key"], r["outcome"]) for r in writes.duplicate_resolution(spark, folder).collect()}
    seen = set()
    for r in sorted(load(folder), key=lambda r: r["arrival"]):
        k = key_of(r, norm_headers(r["headers"]))
        if k is None:
            want = "rejected"
        elif k in existing or k in seen:
            want = "skipped"
        else:
            want = "written"
        if k is not None:
            seen.add(k)
        assert got[r["arrival"]] == (k, want)


def test_delivery_reconciliation(spark, folder):
    outcomes = pq.read_table(os.path.join(folder, "delivery_outcomes.parquet")).to_pylist()
    known = {o["idempotency_key"] for o in outcomes}
    delivered = {(o["sink"], o["idempotency_key"]) for o in outcomes if o["status"] == "committed"}
    routes = {r["arrival"]: r["targets"] for r in routing.route_selection(spark, folder).collect()}
    expected = set()
    for r in load(folder):
        k = key_of(r, norm_headers(r["headers"]))
        if k in known:
            expected |= {(t["sink"], k) for t in routes[r["arrival"]]}
    got = {(r["sink"], r["idempotency_key"]): r["issue"] for r in writes.delivery_reconciliation(spark, folder).collect()}
    want = {p: "missing" for p in expected - delivered} | {p: "unexpected" for p in delivered - expected}
    assert got == want


def test_message_inspection(spark, folder):
    rows = sorted((r for r in load(folder) if r["stream"] == "ORDERS"), key=lambda r: (seq_of(r) is None, seq_of(r) or 0, r["arrival"]))
    want, used = [], 0
    for r in rows[:10]:
        size = len(r["data"] or b"")
        if used + size > 1_048_576:
            break
        used += size
        want.append(r["arrival"])
    got = ordering.message_inspection(spark, folder).orderBy("position").collect()
    assert [g["arrival"] for g in got] == want
    for g in got:
        names = [h["key"] for h in g["headers"]]
        assert names == sorted(names) and len(names) <= 32
        assert all(len(h["value"].encode()) <= 256 for h in g["headers"])


def test_payload_normalization(spark, folder):
    got = {r["arrival"]: r.asDict() for r in messages.payload_normalization(spark, folder).collect()}
    for r in load(folder):
        data = r["data"] or b""
        g = got[r["arrival"]]
        ok, v = parse_bytes_strict(data)
        if ok:
            assert g["original_format"] == "json" and json.loads(g["value_json"]) == v
        else:
            try:
                text = data.decode("utf-8")
                assert g["original_format"] == "text" and json.loads(g["value_json"]) == {"format": "text", "text": text}
            except UnicodeDecodeError:
                assert g["original_format"] == "bytes"
                assert json.loads(g["value_json"]) == {"format": "bytes", "base64": base64.b64encode(data).decode()}
        assert g["sha256"] == hashlib.sha256(data).hexdigest() and g["size_bytes"] == len(data)


def test_fan_out_targets(spark, folder):
    routes = {r["arrival"]: r["targets"] for r in routing.route_selection(spark, folder).collect()}
    got = {(r["arrival"], r["sink"]): r.asDict() for r in routing.fan_out_targets(spark, folder).collect()}
    need = collections.defaultdict(bool)
    for a, ts in routes.items():
        for t in ts:
            need[(a // 64, t["sink"])] |= bool(t["required"])
    want = {}
    for a, ts in routes.items():
        for i, t in enumerate(ts):
            want[(a, t["sink"])] = dict(arrival=a, sink=t["sink"], required=t["required"], batch_id=a // 64,
                                        batch_required=need[(a // 64, t["sink"])], position=i)
    assert got == want


def test_poison_message_report(spark, folder):
    adv = pq.read_table(os.path.join(folder, "advisories.parquet")).to_pylist()
    kinds = {r["arrival"]: r for r in advisories.poison_message_report(spark, folder).collect()}
    msgs = load(folder)
    dead = {(d["stream"], d["stream_sequence"]) for d in pq.read_table(os.path.join(folder, "dead_letters.parquet")).to_pylist()}
    for a, g in kinds.items():
        row = next(x for x in adv if x["arrival"] == a)
        ok, v = parse_bytes_strict(row["data"])
        assert ok and v["stream"] == g["stream"] and v["stream_seq"] == g["stream_seq"]
        assert g["deliveries"] == v.get("deliveries")
        named = sorted((m for m in msgs if m["stream"] == g["stream"] and m["stream_sequence"] == g["stream_seq"]), key=lambda m: m["arrival"])
        assert g["subject"] == (named[0]["subject"] if named else None)
        assert g["dead_lettered"] == ((g["stream"], g["stream_seq"]) in dead)
