"""Spark jobs compared row by row with plain-Python versions of the same rules over whole tables."""

import datetime as dt
import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest

from eventledger.plans import gates, messages, ordering, routing

CONTROL = re.compile(r"[\x00-\x1f\x7f]")


def load(folder):
    return pq.read_table(os.path.join(folder, "broker_messages.parquet")).to_pylist()


def norm_headers(raw):
    out = {}
    for e in raw or []:
        k, v = e["key"], e["value"]
        if k is None or v is None:
            continue
        k = k.strip()
        if not k or CONTROL.search(k):
            continue
        out[k] = v  # dict keeps the first position and takes the last value
    return out


def lookup(h, name):
    for k, v in h.items():
        if k.lower() == name.lower():
            return v
    return None


def message_id(h):
    for n in ("Nats-Msg-Id", "Nats-Message-Id", "message-id"):
        v = lookup(h, n)
        if v:
            return v
    return None


def blank_null(v):
    v = v.strip()
    return v or None


def labels_of(text):
    out = []
    for item in text.split(";"):
        item = item.strip()
        if item and item not in out:
            out.append(item)
    return out


def match(pattern, subject):
    pt, st = pattern.split("."), subject.split(".")
    for i, tok in enumerate(pt):
        if tok == ">":
            return i == len(pt) - 1 and len(st) > i
        if i >= len(st) or (tok != "*" and tok != st[i]):
            return False
    return len(st) == len(pt)


RULES = [("alerts.*", "priority", "urgent"), ("orders.>", "classification", "internal"), ("orders.>", "labels", ["orders"]), (">", "labels", ["feed"])]
DEFAULTS = {"priority": "normal", "classification": "unclassified", "labels": []}
HEADERS = {"priority": "X-Priority", "classification": "X-Classification", "labels": "X-Labels"}


def metadata(row, h):
    out = {}
    for field in ("priority", "classification", "labels"):
        v = lookup(h, HEADERS[field])
        if v is not None:
            out[field] = labels_of(v) if field == "labels" else blank_null(v)
            continue
        for pat, f, val in RULES:
            if f == field and match(pat, row["subject"]):
                out[field] = val
                break
        else:
            out[field] = DEFAULTS[field]
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def by_arrival(df):
    return {r["arrival"]: r.asDict(recursive=True) for r in df.collect()}


def test_normalize_messages(spark, folder):
    got = by_arrival(messages.normalize_messages(spark, folder))
    for row in load(folder):
        g = got[row["arrival"]]
        h = norm_headers(row["headers"])
        assert g["headers"] == h
        assert g["message_id"] == message_id(h)
        nd = row["num_delivered"]
        assert g["redelivered"] == (None if nd is None or nd < 1 else nd > 1)
        for c in ("stream_sequence", "consumer_sequence", "pending"):
            assert g[c] == (row[c] if row[c] is not None and row[c] >= 0 else None)


def test_metadata_presence_keys(spark, folder):
    meta = by_arrival(messages.message_metadata(spark, folder))
    pres = by_arrival(messages.payload_presence(spark, folder))
    keys = by_arrival(messages.idempotency_keys(spark, folder))
    for row in load(folder):
        a = row["arrival"]
        h = norm_headers(row["headers"])
        m = metadata(row, h)
        assert (meta[a]["priority"], meta[a]["classification"], meta[a]["labels"]) == (m["priority"], m["classification"], m["labels"]), a
        data = row["data"] or b""
        size = lookup(h, "Nats-Msg-Size")
        valid = size is not None and re.fullmatch(r"[+-]?[0-9]+", size.strip()) is not None and int(size.strip()) >= 0
        p = pres[a]
        assert p["size_header"] == size
        assert p["size_header_malformed"] == (size is not None and not valid)
        assert p["payload_omitted"] == (len(data) == 0 and valid)
        assert p["original_size_bytes"] == (int(size.strip()) if valid else len(data))
        seq = row["stream_sequence"] if row["stream_sequence"] is not None and row["stream_sequence"] >= 0 else None
        mid = message_id(h)
        if row["stream"] is not None and seq is not None:
            key = f"stream-sequence:{row['stream']}:{seq}"
        elif mid is not None:
            key = f"message-id:{mid}"
        elif not p["payload_omitted"]:
            key = f"payload-sha256:{row['subject']}:{hashlib.sha256(data).hexdigest()}"
        else:
            key = None
        assert keys[a]["idempotency_key"] == key


def parse_time(v):
    if v is None or not v.strip():
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if not re.match(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}", v.strip()):
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def us(t):
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def test_freshness(spark, folder):
    got = by_arrival(messages.message_freshness(spark, folder))
    for row in load(folder):
        h = norm_headers(row["headers"])
        raw = lookup(h, "Nats-Time-Stamp")
        hdr = parse_time(raw)
        ts = row["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None) if row["timestamp"] else None
        rec = row["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        created = hdr or ts
        g = got[row["arrival"]]
        assert g["created_at"] == created
        assert g["header_malformed"] == (raw is not None and bool(raw.strip()) and hdr is None)
        if created is None:
            assert g["age_at_receive_us"] is None and g["clock_skew_us"] is None
        else:
            assert g["age_at_receive_us"] == max(0, us(rec) - us(created))
            assert g["age_at_store_us"] == max(0, us(rec) + 2_000_000 - us(created))
            assert g["clock_skew_us"] == max(0, us(created) - us(rec))


LIMITS = [("payload_bytes", 65536), ("header_count", 16), ("header_name_bytes", 64), ("header_value_bytes", 1024),
          ("header_total_bytes", 4096), ("label_count", 8), ("label_bytes", 32), ("labels_total_bytes", 256)]


def test_size_and_content_gates(spark, folder):
    size = by_arrival(gates.size_policy_gate(spark, folder))
    content = by_arrival(gates.content_policy_gate(spark, folder))
    for row in load(folder):
        a = row["arrival"]
        h = norm_headers(row["headers"])
        m = metadata(row, h)
        def b(s):
            return len(s.encode("utf-8"))

        actual = {
            "payload_bytes": len(row["data"] or b""), "header_count": len(h),
            "header_name_bytes": max([b(k) for k in h] or [0]), "header_value_bytes": max([b(v) for v in h.values()] or [0]),
            "header_total_bytes": sum(b(k) + b(v) for k, v in h.items()), "label_count": len(m["labels"]),
            "label_bytes": max([b(x) for x in m["labels"]] or [0]), "labels_total_bytes": sum(b(x) for x in m["labels"]),
        }
        assert size[a]["violations"] == [n for n, lim in LIMITS if actual[n] > lim]
        reasons = []
        if m["classification"] is None:
            reasons.append("classification_required")
        if match("orders.*", row["subject"]) and not {"orders", "audit"} <= set(m["labels"]):
            reasons.append("required_label_missing")
        if match("payments.>", row["subject"]) and m["priority"] is None:
            reasons.append("priority_required")
        assert content[a]["reasons"] == reasons


LANES = [("urgent", ("flash", "immediate", "urgent"), 2), ("high", ("high",), 2), ("routine", ("routine", "normal", "medium"), 1), ("low", ("low", "deferred"), 1)]


def test_priority_lane_order(spark, folder):
    got = by_arrival(ordering.priority_lane_order(spark, folder))
    batches = {}
    for row in load(folder):
        p = metadata(row, norm_headers(row["headers"]))["priority"]
        if p is not None and (len(p) > 64 or CONTROL.search(p)):
            lane = None
        else:
            lane = next((i for i, (_, ps, _) in enumerate(LANES) if p is not None and p.lower() in ps), 2)
        batches.setdefault(row["arrival"] // 64, []).append((row["arrival"], lane))
    for bid, rows in batches.items():
        counters, keyed = {}, []
        for arrival, lane in sorted(rows):
            if lane is None:
                assert got[arrival]["lane"] is None and got[arrival]["position"] is None
                continue
            r = counters.get(lane, 0)
            counters[lane] = r + 1
            keyed.append((r // LANES[lane][2], lane, r, arrival))
        for pos, (_, lane, _, arrival) in enumerate(sorted(keyed)):
            assert got[arrival]["batch_id"] == bid and got[arrival]["lane"] == LANES[lane][0] and got[arrival]["position"] == pos


def test_route_selection(spark, folder):
    rules = sorted(pq.read_table(os.path.join(folder, "route_rules.parquet")).to_pylist(), key=lambda r: r["position"])
    got = by_arrival(routing.route_selection(spark, folder))
    for row in load(folder):
        m = metadata(row, norm_headers(row["headers"]))
        names, targets = [], []
        for r in rules:
            ok = match(r["subject_pattern"], row["subject"])
            ok = ok and (r["priorities"] is None or m["priority"] in r["priorities"])
            ok = ok and (r["classifications"] is None or m["classification"] in r["classifications"])
            ok = ok and (r["labels_all"] is None or set(r["labels_all"]) <= set(m["labels"]))
            ok = ok and (r["labels_any"] is None or bool(set(r["labels_any"]) & set(m["labels"])))
            ok = ok and (r["labels_none"] is None or not set(r["labels_none"]) & set(m["labels"]))
            if ok:
                names.append(r["route_name"])
                for t in r["targets"]:
                    if t["sink"] not in [x["sink"] for x in targets]:
                        targets.append(t)
        g = got[row["arrival"]]
        assert g["matched_routes"] == names and g["targets"] == targets
        assert g["action"] == ("routed" if names else "ignored")
