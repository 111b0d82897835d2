"""Destinations of an ingest: encrypted bodies, routed tables, newest state, and single columns of the event table."""

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from eventledger.operators.custody import CustodyOptions, verify_custody
from eventledger.operators.gates import ContentPolicy
from eventledger.operators.protect import CIPHER_SCHEMA, decrypt_payloads
from eventledger.plans import settings
from eventledger.plans.ingest import EventDestination, NewestPerKey, RoutedTables, ingest_into
from eventledger.sinks.event_table import EventTable
from eventledger.sinks.table import AppendTable
from tests.helpers import T0, frame, message

CFG = replace(settings.INGEST, signatures=replace(settings.SIGNATURE_POLICY, rules=()), content=ContentPolicy())
RULES = settings.ENCRYPTED_INGEST.content.rules[-2:]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Only a keyring; the keys are made up for the test."""
    root = tmp_path_factory.mktemp("keys")
    rows = [("enc-2026-b", "encryption", "aes-256-gcm", bytearray(b"k" * 32), T0, None)]
    spark.createDataFrame(rows, "key_id string, purpose string, algorithm string, secret binary, valid_from timestamp, retired_at timestamp").write.parquet(f"{root}/keyring.parquet")
    return str(root)


def log(spark):
    """Made-up messages of several subjects, some without a position, a message id or a readable body."""
    rows = []
    for i in range(60):
        subject = ["orders.created", "payments.card", "tracks.t1.position", "alerts.fire", "orders.secret"][i % 5]
        body = json.dumps({"order_id": f"O-{i % 7}", "n": i % 11}).encode() if i % 13 else b"not json \xff"
        seq = None if i % 17 == 3 else i % 37
        headers = [] if i % 10 == 6 else [("Nats-Msg-Id", f"m-{i % 31}")]
        rows.append(message(i, subject, body, headers, stream="S" if i % 2 else "T", seq=seq, received_at=T0 + dt.timedelta(seconds=i)))
    return frame(spark, rows)


def plain(spark):
    return {r["arrival"]: r for r in log(spark).collect()}


def test_sensitive_bodies_are_only_stored_encrypted(spark, folder, tmp_path):
    cfg = replace(CFG, encryption=settings.ENCRYPTION_POLICY, content=ContentPolicy(RULES), custody=CustodyOptions("sha512", "custody-x"))
    root = f"file://{tmp_path}/run"
    table = EventTable(spark, f"{root}/events")
    job = ingest_into(spark, folder, EventDestination(table, cfg), root, cfg, raw=log(spark))
    messages, keyring = plain(spark), spark.read.parquet(f"{folder}/keyring.parquet")
    events = table.read().checkpoint()
    assert events.count() > 20
    checked = verify_custody(events).select("payload_ok", "metadata_ok", "record_ok", F.get_json_object("metadata_json", "$.custody.key_id").alias("key")).distinct().collect()
    assert [tuple(r) for r in checked] == [(True, True, True, "custody-x")]
    secret = events.where("subject = 'orders.secret' or subject like 'payments.%'").withColumn("cipher", F.from_json("payload_json", CIPHER_SCHEMA))
    opened = {(r["stream_name"], r["stream_sequence"]): bytes(r["plaintext"]) for r in decrypt_payloads(secret, keyring).collect()}
    last = {(r["stream"], r["stream_sequence"]): r for r in messages.values() if r["stream_sequence"] is not None}
    assert opened and all(bytes(last[k]["data"]) == body for k, body in opened.items())
    letters = job.dead_letters.read().where("subject = 'orders.secret' or subject like 'payments.%'").select("arrival", F.unbase64("payload_base64").alias("body")).collect()
    assert letters and all(json.loads(bytes(r["body"]))["schema"] == "encrypted-payload" for r in letters)


def test_covered_bodies_without_a_key_are_not_stored(spark, folder, tmp_path):
    cfg = replace(CFG, encryption=replace(settings.ENCRYPTION_POLICY, key_id="missing"))
    root = f"file://{tmp_path}/run"
    table = EventTable(spark, f"{root}/events")
    job = ingest_into(spark, folder, EventDestination(table, cfg), root, cfg, raw=log(spark))
    letters = job.dead_letters.read().where("reason = 'encryption_key_missing'").collect()
    assert len(letters) == 24 and all(r["payload_base64"] is None for r in letters)
    assert table.read().where("subject in ('orders.secret', 'payments.card')").count() == 0


def expected_tables(messages):
    """Last delivery and number of deliveries per table and key, and the reasons of refused rows."""
    rows, refused = {}, {}
    for i, m in sorted(messages.items()):
        name, by_id = {"orders": ("events_orders", False), "payments": ("events_payments", True), "tracks": ("events_tracks", False)}.get(m["subject"].split(".")[0], ("events_other", False))
        message_id = m["headers"][0]["value"] if m["headers"] else None
        key = message_id if by_id else (m["stream"], m["stream_sequence"])
        if key is None or (not by_id and m["stream_sequence"] is None):
            refused[i] = "message_id_missing" if by_id else "stream_metadata_missing"
            continue
        rows[name, key] = (i, rows.get((name, key), (0, 0))[1] + 1)
    return sorted((name, *v) for (name, _), v in rows.items()), refused


def test_routed_tables_for_any_cut_of_the_log(spark, folder, tmp_path):
    wanted, refused = expected_tables(plain(spark))
    whole = log(spark)
    cuts = {"one": [whole], "two": [whole.where("arrival < 23"), whole.where("arrival >= 23")], "again": [whole.where("arrival >= 23"), whole, whole]}
    for name, batches in cuts.items():
        root = f"file://{tmp_path}/{name}"
        tables = RoutedTables(spark, f"{root}/tables", settings.TABLE_ROUTES, settings.DEFAULT_TABLE_ROUTE, CFG, compact_every=2)
        for i, raw in enumerate(batches):
            job = ingest_into(spark, folder, tables, root, CFG, batch_id=i, raw=raw)
        got = tables.read().select("target_table", "arrival", "deliveries").collect()
        assert sorted(tuple(r) for r in got) == wanted
        assert [r["arrival"] for r in tables.read("events_payments").select("arrival").orderBy("arrival").collect()] == [a for t, a, _ in wanted if t == "events_payments"]
    assert {r["arrival"]: r["reason"] for r in job.dead_letters.read(only=[2]).collect()} == refused


def test_a_stop_before_the_commit_leaves_no_table_half_written(spark, folder, tmp_path, monkeypatch):
    root = f"file://{tmp_path}/stop"
    tables = RoutedTables(spark, f"{root}/tables", settings.TABLE_ROUTES, settings.DEFAULT_TABLE_ROUTE, CFG)
    publish = type(tables.deliveries.fs).publish

    def stop(self, tmp, final):
        if "deliveries" in final:
            raise OSError("stopped, made up for the test")
        publish(self, tmp, final)

    monkeypatch.setattr(type(tables.deliveries.fs), "publish", stop)
    with pytest.raises(OSError):
        ingest_into(spark, folder, tables, root, CFG, raw=log(spark))
    assert tables.read().count() == 0
    monkeypatch.undo()
    ingest_into(spark, folder, tables, root, CFG, raw=log(spark))
    assert tables.read().count() == len(expected_tables(plain(spark))[0])


def test_newest_state_for_any_cut_of_the_log(spark, folder, tmp_path):
    orders = {}
    for i, m in sorted(plain(spark).items(), reverse=True):
        if m["subject"].startswith("orders.") and m["stream_sequence"] is not None and bytes(m["data"])[:1] == b"{":
            orders.setdefault((m["stream"], json.loads(bytes(m["data"]))["order_id"]), {})[m["stream_sequence"]] = i
    wanted = sorted((*k, max(v), v[max(v)], len(v)) for k, v in orders.items())
    whole = log(spark)
    for name, batches in {"one": [whole], "late": [whole.where("arrival % 3 = 0"), whole.where("arrival % 3 > 0"), whole]}.items():
        state = NewestPerKey(spark, f"file://{tmp_path}/{name}/state", "orders.>", "order_id")
        for i, raw in enumerate(batches):
            ingest_into(spark, folder, state, f"file://{tmp_path}/{name}", CFG, batch_id=i, raw=raw)
        got = state.read().select("stream", "business_key", "stream_sequence", "arrival", "positions").collect()
        assert sorted(tuple(r) for r in got) == wanted


def test_single_columns_over_whole_rows(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame([("S", seq, subject, priority, a) for a, (seq, subject, priority) in enumerate(values)], "stream_name string, stream_sequence long, subject string, priority string, arrival long")

    def read(table):
        return {r["stream_sequence"]: (r["subject"], r["priority"]) for r in table.read().collect()}

    base = EventTable(spark, f"file://{tmp_path}/base")
    base.apply_columns(0, rows((1, "a", "low"), (2, "b", "low"), (2, "c", "high")), ["priority"])
    assert read(base) == {1: ("a", "low"), 2: ("b", "high")}
    table = EventTable(spark, f"file://{tmp_path}/table", base.read())
    assert table.apply_columns(0, rows((1, "x", None), (3, "d", "low")), ["priority"])
    assert not table.apply_columns(0, rows((1, "x", "other")), ["priority"])
    assert {(r["stream_sequence"], r["outcome"]) for r in table.outcome_of(0).collect()} == {(1, "updated"), (3, "inserted")}
    table.apply_columns(1, rows((1, "y", None), (2, "y", "low"), (4, "e", "low"), (4, "f", "high")), [])
    assert read(table) == {1: ("a", None), 2: ("b", "high"), 3: ("d", "low"), 4: ("e", "low")}
    assert table.outcome_of(1).count() == 1  # what changes nothing is not written
    whole = table.read().where("stream_sequence = 3").withColumn("priority", F.lit("whole")).withColumn("arrival", F.lit(0).cast("long"))
    table.apply_batch(2, whole)
    table.apply_columns(3, rows((3, "g", "z"), (1, "h", "i")), ["subject"])
    final = {1: ("h", None), 2: ("b", "high"), 3: ("g", "whole"), 4: ("e", "low")}
    assert read(table) == final
    table.compact()
    assert read(table) == final
    with pytest.raises(ValueError):
        table.apply_columns(4, rows((1, "a", "b")), ["stream_name"])


def test_batches_of_an_append_table_name_their_kind(spark, tmp_path):
    table = AppendTable(spark, f"file://{tmp_path}/kinds")
    for i, kind in enumerate(("", "columns")):
        table.append_batch(i, spark.range(2), kind)
    assert table.kinds() == {0: "", 1: "columns"} and {r["batch_id"] for r in table.read().collect()} == {0, 1}


def test_limits_on_context_snapshot_and_record(spark, folder):
    from eventledger.operators.pipeline import prepare

    keyring = spark.read.parquet(f"{folder}/keyring.parquet")
    context = json.dumps({"correlation_id": "c" * 60})
    rows = [message(0), message(1, headers=[("Nats-Msg-Id", "m"), ("X-Context", context)]), message(2, data=b'"' + b"x" * 3000 + b'"'), message(3, headers=[("Nats-Msg-Id", "m" * 400)])]
    for limits, wanted in (({}, {}), ({"context_bytes": 50}, {1: "context_bytes"}), ({"snapshot_bytes": 1500}, {3: "snapshot_bytes"}), ({"record_bytes": 3000}, {2: "record_bytes"})):
        cfg = replace(CFG, size=replace(CFG.size, **limits))
        got = prepare(frame(spark, rows), keyring, cfg).where("stage is not null").select("arrival", "stage", "reason").collect()
        assert {r["arrival"]: r["reason"] for r in got} == wanted and all(r["stage"] == "size" for r in got)
