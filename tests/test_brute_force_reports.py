"""More jobs compared with plain-Python versions over whole tables (sf0.01 and the odd tables)."""

import collections
import datetime as dt
import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest

from eventledger.functions.jsonfn import parse_bytes_strict
from eventledger.plans import advisories, ordering, writes
from tests.test_brute_force import load, message_id, metadata, norm_headers, us


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def utc(t):
    return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def seq_of(row):
    s = row["stream_sequence"]
    return s if s is not None and s >= 0 else None


def test_keyed_writes(spark, folder):
    stored = pq.read_table(os.path.join(folder, "stored_events.parquet")).to_pylist()
    incoming = sorted((r for r in load(folder) if r["stream"] is not None and seq_of(r) is not None), key=lambda r: r["arrival"])
    target, copies = {}, collections.defaultdict(list)
    for s in stored:
        target.setdefault((s["stream_name"], s["stream_sequence"]), s)
        copies[(s["stream_name"], s["stream_sequence"])].append(s)
    ii = {(r["stream_name"], r["stream_sequence"]): r.asDict() for r in writes.insert_ignore_events(spark, folder).collect()}
    first = {}
    for r in incoming:
        first.setdefault((r["stream"], seq_of(r)), r)
    assert set(ii) == set(target) | set(first)
    for k, g in ii.items():
        if k in target:
            # copies of a stored key normally agree; where they do not (odd rows), any copy may be kept
            assert g["source"] == "stored" and g["subject"] in {c["subject"] for c in copies[k]}
        else:
            r = first[k]
            assert g["source"] == "incoming" and g["subject"] == r["subject"]
            assert g["message_id"] == message_id(norm_headers(r["headers"]))
            assert g["received_at_epoch_ns"] == us(utc(r["received_at"])) * 1000
    me = {(r["stream_name"], r["stream_sequence"]): r.asDict() for r in writes.merge_events(spark, folder).collect()}
    last = {}
    for r in incoming:
        last[(r["stream"], seq_of(r))] = r
    for k, g in me.items():
        if k in last:
            r = last[k]
            prio = metadata(r, norm_headers(r["headers"]))["priority"]
            rec = us(utc(r["received_at"])) * 1000
            assert (g["priority"], g["received_at_epoch_ns"]) == (prio, rec)
            if k in target:
                vals = {(c["priority"], c["received_at_epoch_ns"]) for c in copies[k]}
                assert g["subject"] in {c["subject"] for c in copies[k]}
                if len(vals) == 1:
                    assert g["outcome"] == ("unchanged" if vals == {(prio, rec)} else "updated")
            else:
                assert g["subject"] == first[k]["subject"] and g["outcome"] == "inserted"
        else:
            assert g["outcome"] == "unchanged" and g["priority"] in {c["priority"] for c in copies[k]}


def test_message_redaction(spark, folder):
    got = {r["arrival"]: r.asDict() for r in ordering.message_redaction(spark, folder).collect()}
    words = ("authorization", "cookie", "credential", "jwt", "nkey", "password", "secret", "token")

    def keys_of(v):
        out = []
        if isinstance(v, dict):
            for k, x in v.items():
                out.append(k)
                out += keys_of(x)
        elif isinstance(v, list):
            for x in v:
                out += keys_of(x)
        return out

    for row in load(folder):
        h = norm_headers(row["headers"])
        want = {}
        for k, v in h.items():
            masked = any(w in k.lower() for w in words)
            if k.lower() == "x-context":
                ok, parsed = parse_bytes_strict(v.encode())
                if ok and any(any(w in key.lower() for w in words) for key in keys_of(parsed)):
                    masked = True
            want[k] = "[REDACTED]" if masked else v
        g = got[row["arrival"]]
        assert g["headers"] == want, row["arrival"]
        assert g["payload_size"] == len(row["data"] or b"")
        assert g["payload_sha256"] == hashlib.sha256(row["data"] or b"").hexdigest()


def test_advisory_counts(spark, folder):
    from tests.test_brute_force import match

    got = {r["category"]: r["rows"] for r in advisories.advisory_counts(spark, folder).collect()}
    kinds = ("api_audit", "consumer_action", "consumer_leader_elected", "consumer_quorum_lost", "max_deliver", "nak",
             "stream_action", "stream_leader_elected", "stream_quorum_lost", "terminated")
    p = "$JS.EVENT.ADVISORY"
    stream_kind = {"CREATED": "stream_action", "DELETED": "stream_action", "MODIFIED": "stream_action",
                   "LEADER_ELECTED": "stream_leader_elected", "QUORUM_LOST": "stream_quorum_lost"}
    consumer_kind = {"CREATED": "consumer_action", "DELETED": "consumer_action", "MODIFIED": "consumer_action",
                     "MAX_DELIVERIES": "max_deliver", "MSG_NAKED": "nak", "MSG_TERMINATED": "terminated",
                     "LEADER_ELECTED": "consumer_leader_elected", "QUORUM_LOST": "consumer_quorum_lost"}
    want = collections.Counter()
    for row in pq.read_table(os.path.join(folder, "advisories.parquet")).to_pylist():
        s = row["subject"]
        by_subject = None
        if match(f"{p}.API", s) or match(f"{p}.API.>", s):
            by_subject = "api_audit"
        for ev, k in stream_kind.items():
            if by_subject is None and match(f"{p}.STREAM.{ev}.*", s):
                by_subject = k
        for ev, k in consumer_kind.items():
            if by_subject is None and match(f"{p}.CONSUMER.{ev}.*.*", s):
                by_subject = k
        if by_subject is None:
            want["filtered"] += 1
            continue
        data = row["data"] or b""
        ok, v = parse_bytes_strict(data) if len(data) <= 65536 else (False, None)
        if not ok or not isinstance(v, dict):
            want["parse_error"] += 1
            continue
        t = v.get("type")
        prefix = "io.nats.jetstream.advisory.v1."
        want[t[len(prefix):] if isinstance(t, str) and t.startswith(prefix) and t[len(prefix):] in kinds else by_subject] += 1
    assert got == dict(want)
