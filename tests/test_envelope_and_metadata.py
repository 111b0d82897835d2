"""Normalization, payload presence, metadata, idempotency keys, payload normalization and freshness."""

import datetime as dt

from pyspark.sql import functions as F

from eventledger.operators.envelope import normalize_messages, with_payload_presence
from eventledger.operators.freshness import with_freshness
from eventledger.operators.keys import with_business_key, with_idempotency_key
from eventledger.operators.metadata import MetadataPolicy, SubjectRule, with_message_metadata
from eventledger.operators.payload import with_normalized_payload
from tests.helpers import T0, frame, message


def rows_by_arrival(df):
    return {r["arrival"]: r for r in df.collect()}


def test_header_normalization_and_message_id(spark):
    raw = frame(spark, [
        message(1, headers=[(" Nats-Msg-Id ", "m-1"), ("X-A", "1"), ("X-A", "2"), ("", "e"), ("X-\u0001", "c")]),
        message(2, headers=[("nats-message-id", ""), ("message-id", "m-2")], seq=-5, num_delivered=3, pending=-1),
        message(3, headers=[], data=None, num_delivered=0),
        message(4, headers=[("Nats-Msg-Id", None), ("Nats-Message-Id", "m-4")], num_delivered=None),
    ])
    out = rows_by_arrival(normalize_messages(raw))
    assert [e["key"] for e in out[1]["header_entries"]] == ["Nats-Msg-Id", "X-A"]
    assert out[1]["headers"]["X-A"] == "2"
    assert out[1]["message_id"] == "m-1"
    assert out[2]["message_id"] == "m-2" and out[2]["stream_sequence"] is None and out[2]["pending"] is None
    assert out[2]["redelivered"] is True
    assert out[3]["data"] == bytearray(b"") and out[3]["redelivered"] is None and out[3]["message_id"] is None
    assert out[4]["message_id"] == "m-4" and out[4]["redelivered"] is None
    assert out[1]["redelivered"] is False


def test_payload_presence(spark):
    raw = frame(spark, [
        message(1, data=b"", headers=[("Nats-Msg-Size", " 120 ")]),
        message(2, data=b"", headers=[("Nats-Msg-Size", "-3")]),
        message(3, data=b"abc", headers=[("Nats-Msg-Size", "x")]),
        message(4, data=None, headers=[]),
    ])
    out = rows_by_arrival(with_payload_presence(normalize_messages(raw)))
    assert out[1]["payload_omitted"] and out[1]["omitted_reason"] == "headers_only" and out[1]["original_size_bytes"] == 120
    assert not out[2]["payload_omitted"] and out[2]["size_header_malformed"] and out[2]["original_size_bytes"] == 0
    assert out[3]["payload_present"] and out[3]["size_header_malformed"] and out[3]["original_size_bytes"] == 3
    assert not out[4]["payload_present"] and not out[4]["size_header_malformed"] and out[4]["delivered_size_bytes"] == 0


POLICY = MetadataPolicy(
    rules=(SubjectRule("alerts.*", priority="urgent"), SubjectRule("orders.>", classification="internal", labels=("orders",)), SubjectRule(">", labels=("feed",))),
)


def test_message_metadata(spark):
    raw = frame(spark, [
        message(1, headers=[("X-Labels", "alpha; beta ;alpha;;gamma")]),
        message(2, headers=[("X-Priority", "  "), ("X-Classification", "")]),
        message(3, subject="alerts.fire", headers=[]),
        message(4, subject="misc.x", headers=[("x-priority", " high ")]),
    ])
    out = rows_by_arrival(with_message_metadata(normalize_messages(raw), POLICY))
    assert out[1]["labels"] == ["alpha", "beta", "gamma"] and out[1]["classification"] == "internal"
    assert out[2]["priority"] is None and out[2]["classification"] is None and out[2]["labels"] == ["orders"]
    assert out[3]["priority"] == "urgent" and out[3]["classification"] == "unclassified" and out[3]["labels"] == ["feed"]
    assert out[4]["priority"] == "high" and out[4]["labels"] == ["feed"]


def test_idempotency_keys(spark):
    raw = frame(spark, [
        message(1),
        message(2, stream=None),
        message(3, stream=None, headers=[]),
        message(4, stream=None, headers=[("Nats-Msg-Size", "10")], data=b""),
    ])
    out = rows_by_arrival(with_idempotency_key(with_payload_presence(normalize_messages(raw))))
    assert out[1]["idempotency_key"] == "stream-sequence:ORDERS:42"
    assert out[2]["idempotency_key"] == "message-id:m-1"
    assert out[3]["idempotency_key"].startswith("payload-sha256:orders.created:")
    assert out[4]["idempotency_key"] is None and out[4]["unavailable_reason"] == "payload_omitted"


def test_payload_normalization(spark):
    raw = frame(spark, [
        message(1, data=b'{"order_id":"O-1001","amount":42.5}'),
        message(2, data=b""),
        message(3, data=b'{"order_id":'),
        message(4, data=bytes([0xFF, 0x00, 0xFE])),
        message(5, data=b'{"k":1,"k":2}'),
        message(6, data=b' {"b":1, "a":"\xc3\xa9"} '),
    ])
    out = rows_by_arrival(with_normalized_payload(normalize_messages(raw)))
    assert out[1]["original_format"] == "json" and not out[1]["wrapped"]
    assert out[1]["value_json"] == '{"amount":42.5,"order_id":"O-1001"}'
    assert out[2]["original_format"] == "text" and out[2]["value_json"] == '{"format":"text","text":""}'
    assert out[3]["original_format"] == "text" and out[3]["wrapped"]
    assert out[4]["original_format"] == "bytes" and out[4]["value_json"] == '{"base64":"/wD+","format":"bytes"}'
    assert out[5]["original_format"] == "text"
    assert out[6]["value_json"] == '{"a":"é","b":1}'
    only = rows_by_arrival(with_normalized_payload(normalize_messages(raw), "json_only"))
    assert only[3]["payload_reason"] == "json_only_rejected" and only[1]["payload_reason"] is None


def test_freshness(spark):
    t10 = dt.datetime(2026, 3, 1, 10, 0, 0)
    raw = frame(spark, [
        message(1, headers=[("Nats-Time-Stamp", "2026-03-01T10:00:00Z")], received_at=t10 + dt.timedelta(minutes=1)),
        message(2, headers=[("Nats-Time-Stamp", "not-a-timestamp")], timestamp=t10, received_at=t10 + dt.timedelta(minutes=1)),
        message(3, headers=[("Nats-Time-Stamp", "2026-03-01T10:05:00+00:00")], received_at=t10),
        message(4, headers=[("Nats-Time-Stamp", "")], received_at=t10),
        message(5, headers=[("Nats-Time-Stamp", "2026-03-01T10:00:00")], received_at=t10),
    ])
    stored = F.col("received_at") + F.expr("INTERVAL 60 SECONDS")
    out = rows_by_arrival(with_freshness(normalize_messages(raw), stored))
    assert out[1]["age_at_receive_us"] == 60_000_000 and out[1]["age_at_store_us"] == 120_000_000
    assert out[1]["created_source"] == "header"
    assert out[2]["header_malformed"] and out[2]["created_source"] == "broker_timestamp" and out[2]["age_at_receive_us"] == 60_000_000
    assert out[3]["clock_skew_us"] == 300_000_000 and out[3]["age_at_receive_us"] == 0
    assert not out[4]["header_malformed"] and out[4]["created_source"] == "missing" and out[4]["age_at_receive_us"] is None
    assert out[5]["created_at"] == dt.datetime(2026, 3, 1, 10, 0, 0)


def test_business_keys(spark):
    raw = frame(spark, [
        message(1, data=b'{"order_id":"O-1"}'), message(2, data=b'{"order_id":12}'), message(3, data=b'{"order_id":null}'),
        message(4, data=b'{"order_id":"  "}'), message(5, data=b'{"order_id":{"a":1}}'), message(6, data=b'{"x":1}'),
        message(7, data=b"nope"), message(8, data=b'{"order_id":true}'), message(9, data=b'{"order_id":1.5}'),
    ])
    out = rows_by_arrival(with_business_key(normalize_messages(raw), "order_id"))
    got = {a: (r["business_key"], r["business_key_reason"]) for a, r in out.items()}
    assert got == {
        1: ("O-1", None), 2: ("12", None), 3: (None, "null_value"), 4: (None, "blank"), 5: (None, "not_scalar"),
        6: (None, "missing"), 7: (None, "not_json"), 8: ("true", None), 9: ("1.5", None),
    }
