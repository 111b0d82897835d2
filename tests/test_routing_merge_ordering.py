"""Routing, fan-out, keyed merges, orderings, chain walks and reports on small hand-built rows."""

import random

from pyspark.sql import functions as F

from eventledger.operators.envelope import normalize_messages
from eventledger.operators.merge import compact_event_table, insert_ignore, merge_rows, reconcile, resolve_duplicates
from eventledger.operators.metadata import MetadataPolicy, with_message_metadata
from eventledger.operators.ordering import Lane, LanePolicy, drain_order, global_position, inspect_messages, weighted_fair_order
from eventledger.operators.reports import FamilyPolicy, FamilyRule, subject_family_counts, summarize_metrics
from eventledger.operators.routing import Route, fan_out, select_routes
from eventledger.operators.walk import walk_to_start
from tests.helpers import frame, message


def test_route_selection_modes(spark):
    routes = [
        Route("r1", "orders.*", (("table", True), ("files", False)), labels_none=("secret",)),
        Route("r2", "orders.>", (("files", True), ("archive", True))),
        Route("r3", ">", (("spool", True),), classifications=("restricted",)),
    ]
    raw = frame(spark, [
        message(1, headers=[("X-Labels", "a")]),
        message(2, headers=[("X-Labels", "secret")]),
        message(3, subject="misc.x", headers=[("X-Classification", "restricted")]),
        message(4, subject="misc.x", headers=[]),
    ])
    env = with_message_metadata(normalize_messages(raw), MetadataPolicy(default_classification=None))
    out = {r["arrival"]: r for r in select_routes(env, routes, "all").collect()}
    assert out[1]["matched_routes"] == ["r1", "r2"]
    assert [(t["sink"], t["required"]) for t in out[1]["targets"]] == [("table", True), ("files", False), ("archive", True)]
    assert out[2]["matched_routes"] == ["r2"]
    assert out[3]["matched_routes"] == ["r3"] and out[4]["action"] == "ignored" and out[4]["targets"] == []
    first = {r["arrival"]: r for r in select_routes(env, routes, "first").collect()}
    assert first[1]["matched_routes"] == ["r1"]
    rows = fan_out(select_routes(env, routes, "all"), batch_size=64).collect()
    files = [r for r in rows if r["sink"] == "files"]
    assert all(r["batch_required"] for r in files)  # one row of the batch requires it
    assert {(r["arrival"], r["position"]) for r in rows if r["sink"] == "archive"} == {(1, 2), (2, 1)}


EV = "stream_name string, stream_sequence bigint, subject string, priority string, arrival bigint"


def test_insert_ignore_and_merge(spark):
    target = spark.createDataFrame([("S", 1, "old", "low", 0), ("S", 1, "old", "low", 0), ("S", 2, "t2", "high", 0)], EV).drop("arrival")
    incoming = spark.createDataFrame([("S", 1, "new", "urgent", 5), ("S", 3, "n3a", None, 7), ("S", 3, "n3b", "low", 9)], EV)
    cols = ["stream_name", "stream_sequence", "subject", "priority"]
    keys = ["stream_name", "stream_sequence"]
    ii = {r["stream_sequence"]: r for r in insert_ignore(target, incoming, keys, cols).collect()}
    assert ii[1]["subject"] == "old" and ii[1]["source"] == "stored" and ii[3]["subject"] == "n3a" and ii[3]["source"] == "incoming"
    again = insert_ignore(insert_ignore(target, incoming, keys, cols).drop("source"), incoming, keys, cols)
    assert sorted((r["stream_sequence"], r["subject"]) for r in again.collect()) == sorted((k, r["subject"]) for k, r in ii.items())
    m = {r["stream_sequence"]: r for r in merge_rows(target, incoming, keys, cols, ["priority"]).collect()}
    assert (m[1]["subject"], m[1]["priority"], m[1]["outcome"]) == ("old", "urgent", "updated")
    assert (m[2]["priority"], m[2]["outcome"]) == ("high", "unchanged")
    assert (m[3]["subject"], m[3]["priority"], m[3]["outcome"]) == ("n3a", "low", "inserted")
    nulls = spark.createDataFrame([("S", 2, "x", None, 1)], EV)
    assert merge_rows(target, nulls, keys, cols, ["priority"]).filter("stream_sequence = 2").first()["priority"] is None


def test_duplicate_resolution_and_reconcile(spark):
    existing = spark.createDataFrame([("k1",)], "idempotency_key string")
    inc = spark.createDataFrame([(1, "k1"), (2, "k2"), (3, "k2"), (4, None)], "arrival bigint, idempotency_key string")
    out = {r["arrival"]: r["outcome"] for r in resolve_duplicates(existing, inc).collect()}
    assert out == {1: "skipped", 2: "written", 3: "skipped", 4: "rejected"}
    exp = spark.createDataFrame([("a", "k1"), ("a", "k1"), ("b", "k2")], "sink string, idempotency_key string")
    got = spark.createDataFrame([("a", "k1"), ("c", "k3")], "sink string, idempotency_key string")
    rec = {(r["sink"], r["idempotency_key"]): r["issue"] for r in reconcile(exp, got, ["sink", "idempotency_key"]).collect()}
    assert rec == {("b", "k2"): "missing", ("c", "k3"): "unexpected"}


def test_weighted_fair_order_example(spark):
    lanes = LanePolicy(lanes=(Lane("urgent", ("urgent",), 2), Lane("routine", ("routine", "normal"), 1)), default_lane="routine")
    df = spark.createDataFrame(
        [(1, "urgent"), (2, "urgent"), (3, "urgent"), (4, "routine"), (5, "routine"), (6, "x" * 65)],
        "arrival bigint, priority string",
    ).withColumn("batch_id", F.lit(0).cast("long"))
    out = weighted_fair_order(df, lanes).collect()
    order = [r["arrival"] for r in sorted((r for r in out if r["position"] is not None), key=lambda r: r["position"])]
    assert order == [1, 2, 4, 3, 5]
    assert [r["lane"] for r in out if r["arrival"] == 6] == [None]


def test_drain_order_and_global_position(spark):
    spool = spark.createDataFrame([("a", 7, 1, "h1"), ("b", 2, 2, "h2"), ("c", 5, 3, "h3")],
                                  "record_name string, priority_rank int, spooled_at_epoch_ns bigint, idempotency_key_sha256 string")
    assert [r["record_name"] for r in drain_order(spool).orderBy("position").collect()] == ["b", "c", "a"]
    rng = random.Random(1)
    vals = [(rng.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(vals, "v int, i int")
    got = {r["i"]: r["position"] for r in global_position(df, [F.col("v"), F.col("i")], partitions=7).collect()}
    expected = {i: p for p, (v, i) in enumerate(sorted(vals), start=1)}
    assert got == expected


def test_inspection_budget_and_redaction(spark):
    # the Authorization value is made up for the test
    raw = frame(spark, [
        message(i, data=b"x" * 400_000, seq=i, headers=[("Authorization", "secret-made-up"), ("X-Long", "é" * 200)]) for i in range(1, 6)
    ])
    out = inspect_messages(normalize_messages(raw), "ORDERS").collect()
    assert [r["position"] for r in out] == [1, 2]  # the third would pass 1 MiB
    hdrs = {h["key"]: h["value"] for h in out[0]["headers"]}
    assert hdrs["Authorization"] == "[REDACTED]"
    assert len(hdrs["X-Long"].encode()) <= 256 and hdrs["X-Long"] == "é" * 128


def _brute_walk(parent: dict):
    out = {}
    for n in parent:
        seen, cur, steps = set(), n, 0
        while True:
            p = parent[cur]
            if p is None or p not in parent:
                out[n] = (cur, steps)
                break
            if cur in seen:
                out[n] = (None, None)
                break
            seen.add(cur)
            cur, steps = p, steps + 1
    return out


def test_walk_to_start_matches_brute_force(spark):
    rng = random.Random(5)
    parent = {}
    for i in range(400):
        r = rng.random()
        parent[f"n{i}"] = None if r < 0.1 else (f"gone{i}" if r < 0.15 else f"n{rng.randint(0, 399)}")
    edges = spark.createDataFrame(list(parent.items()), "node string, parent string")
    got = {r["node"]: (r["start"], r["distance"]) for r in walk_to_start(edges).collect()}
    assert got == _brute_walk(parent)


def test_subject_family_counts_example(spark):
    policy = FamilyPolicy(allow=(FamilyRule("orders.*", "orders"),), deny=("orders.secret",), max_labels=20)
    df = spark.createDataFrame([(1, "orders.created"), (2, "orders.updated"), (3, "orders.secret"), (4, "payments.created")], "arrival bigint, subject string")
    out = {r["label"]: r["messages"] for r in subject_family_counts(df, policy).collect()}
    assert out == {"orders": 2, "denied": 2}
    many = spark.createDataFrame([(i, f"t.{i}") for i in range(30)], "arrival bigint, subject string")
    folded = {r["label"]: r["messages"] for r in subject_family_counts(many, FamilyPolicy(allow=(FamilyRule("t.*", "s", "subject"),), max_labels=20)).collect()}
    assert folded["other"] == 10 and "t.0" in folded and "t.25" not in folded


def test_metric_summary(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    rows = [(1, "w", t, "counter", "c", 2.0), (2, "w", t, "counter", "c", 3.0), (3, "w", t, "gauge", "g", 1.0),
            (4, "w", t + dt.timedelta(1), "gauge", "g", 9.0), (5, "w", t, "observation", "o", 4.0), (6, "w", t, "observation", "o", float("nan"))]
    df = spark.createDataFrame(rows, "sample_id bigint, worker_id string, recorded_at timestamp, kind string, name string, value double")
    out = {r["metric"]: r["value"] for r in summarize_metrics(df).collect()}
    assert out == {"c": 5.0, "g": 9.0, "o.count": 1.0, "o.sum": 4.0, "o.min": 4.0, "o.max": 4.0, "o.last": 4.0}


def test_compaction_keeps_first_write(spark):
    from eventledger.sources.tables import EVENT_COLUMNS, STORED_EVENTS

    def row(seq, stored, meta):
        base = {c: None for c in EVENT_COLUMNS}
        base.update(stream_name="S" if seq is not None else None, stream_sequence=seq, subject="s", stored_at_epoch_ns=stored, metadata_json=meta,
                    headers_json="{}", mission_metadata_json="null", payload_json="{}", received_at_epoch_ns=1)
        return tuple(base[c] for c in EVENT_COLUMNS)

    df = spark.createDataFrame([row(1, 5, "b"), row(1, 5, "a"), row(1, 9, "0"), row(None, 1, "x"), row(None, 1, "x")], STORED_EVENTS)
    out = compact_event_table(df).collect()
    assert len(out) == 2
    assert [r["metadata_json"] for r in out if r["stream_sequence"] == 1] == ["a"]
