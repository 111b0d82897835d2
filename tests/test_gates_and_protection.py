"""Signatures, size and content gates, the dead-letter split, encryption and custody."""

import base64
import hashlib
import hmac
import json

from pyspark.sql import functions as F

from eventledger.operators.custody import CustodyOptions, audit_chain, verify_custody, with_custody
from eventledger.operators.envelope import normalize_messages, with_payload_presence
from eventledger.operators.gates import (
    ContentPolicy,
    ContentRule,
    SignaturePolicy,
    SignatureRule,
    SizeLimits,
    apply_content_policy,
    apply_size_policy,
    sign_messages,
    verify_signatures,
)
from eventledger.operators.metadata import MetadataPolicy, with_message_metadata
from eventledger.operators.payload import with_normalized_payload
from eventledger.operators.protect import EncryptionPolicy, EncryptionRule, decrypt_payloads, encrypt_payloads, rekey_payloads
from eventledger.operators.snapshot import with_metadata_snapshot
from eventledger.operators.freshness import with_freshness
from eventledger.sources.tables import KEYRING
from tests.helpers import T0, frame, message

# dummy key material made up for these tests
SIG_KEY = bytes(range(32))
ENC_A = bytes(range(1, 33))
ENC_B = bytes(range(2, 34))


def keyring(spark):
    return spark.createDataFrame(
        [("k1", "signing", "hmac-sha256", SIG_KEY, T0, None), ("e1", "encryption", "aes-256-gcm", ENC_A, T0, None),
         ("e2", "encryption", "aes-256-gcm", ENC_B, T0, None)],
        KEYRING,
    )


def expected_signature(key: bytes, body: bytes, message_id, subject: str) -> str:
    doc = {"schema": "message-authenticity", "version": 1, "algorithm": "hmac-sha256", "key_id": "k1",
           "payload_sha256": hashlib.sha256(body).hexdigest(), "metadata": {"message_id": message_id, "subject": subject}}
    msg = json.dumps(doc, sort_keys=True, separators=(",", ":"), ensure_ascii=False).encode()
    return base64.b64encode(hmac.new(key, msg, hashlib.sha256).digest()).decode()


POLICY = SignaturePolicy(rules=(SignatureRule("payments.>"),))


def test_signature_reasons_in_order(spark):
    good = expected_signature(SIG_KEY, b'{"amount":1}', "m-1", "payments.captured")
    base = [("Nats-Msg-Id", "m-1")]
    raw = frame(spark, [
        message(1, "payments.captured", b'{"amount":1}', base + [("X-Signature-Algorithm", "hmac-sha256"), ("X-Signature-Key-Id", "k1"), ("X-Signature", good)]),
        message(2, "payments.captured", b'{"amount":1}', base),
        message(3, "payments.captured", b'{"amount":1}', base + [("X-Signature-Algorithm", "md5")]),
        message(4, "payments.captured", b'{"amount":1}', base + [("X-Signature-Algorithm", "hmac-sha256")]),
        message(5, "payments.captured", b'{"amount":1}', base + [("X-Signature-Algorithm", "hmac-sha256"), ("X-Signature-Key-Id", "nope")]),
        message(6, "payments.captured", b'{"amount":1}', base + [("X-Signature-Algorithm", "hmac-sha256"), ("X-Signature-Key-Id", "k1")]),
        message(7, "payments.captured", b'{"amount":2}', base + [("X-Signature-Algorithm", "hmac-sha256"), ("X-Signature-Key-Id", "k1"), ("X-Signature", good)]),
        message(8, "payments.captured", b'{"amount":1}', base + [("X-Signature-Algorithm", "hmac-sha256"), ("X-Signature-Key-Id", "k1"), ("X-Signature", "%%%")]),
        message(9, "orders.created", b"{}", base),
    ])
    out = {r["arrival"]: r["signature_reason"] for r in verify_signatures(normalize_messages(raw), keyring(spark), POLICY).collect()}
    assert out == {1: None, 2: "algorithm_header_missing", 3: "algorithm_mismatch", 4: "key_id_header_missing",
                   5: "key_id_mismatch", 6: "signature_header_missing", 7: "signature_invalid", 8: "signature_invalid", 9: None}


def test_signing_round_trip(spark):
    raw = frame(spark, [message(i, "payments.x", f'{{"n":{i}}}'.encode(), [("Nats-Msg-Id", f"m-{i}")] if i % 2 else []) for i in range(6)])
    env = normalize_messages(raw)
    signed = sign_messages(env, keyring(spark), "k1", POLICY)
    resigned = signed.withColumn(
        "headers",
        F.concat(F.col("raw_headers"), F.array(
            F.struct(F.lit("X-Signature-Algorithm").alias("key"), F.col("signature_algorithm").alias("value")),
            F.struct(F.lit("X-Signature-Key-Id").alias("key"), F.col("signature_key_id").alias("value")),
            F.struct(F.lit("X-Signature").alias("key"), F.col("signature").alias("value")),
        )),
    ).select(*raw.columns)
    checked = verify_signatures(normalize_messages(resigned), keyring(spark), SignaturePolicy(rules=(SignatureRule(">"),)))
    assert checked.filter(F.col("signature_reason").isNotNull()).count() == 0


def test_size_policy(spark):
    limits = SizeLimits(payload_bytes=10, header_count=2, header_name_bytes=5, header_value_bytes=3, header_total_bytes=12,
                        label_count=1, label_bytes=3, labels_total_bytes=4)
    raw = frame(spark, [
        message(1, data=b"x" * 11, headers=[("Abcdef", "1234"), ("X-Labels", "aa;bbbb"), ("C", "1")]),
        message(2, data=b"x", headers=[("A", "1")]),
    ])
    env = with_message_metadata(normalize_messages(raw), MetadataPolicy(default_labels=()))
    out = {r["arrival"]: r["size_violations"] for r in apply_size_policy(env, limits).collect()}
    assert out[1] == ["payload_bytes", "header_count", "header_name_bytes", "header_value_bytes", "header_total_bytes",
                      "label_count", "label_bytes", "labels_total_bytes"]
    assert out[2] == []


def test_content_policy_all_rules_apply(spark):
    policy = ContentPolicy(rules=(ContentRule(">", require_classification=True), ContentRule("orders.*", required_labels=("orders", "audit"))))
    raw = frame(spark, [
        message(1, headers=[("X-Classification", "secret"), ("X-Labels", "orders")]),
        message(2, headers=[("X-Classification", " "), ("X-Labels", "orders;audit")]),
        message(3, subject="misc.x", headers=[("X-Classification", "c")]),
    ])
    env = with_message_metadata(normalize_messages(raw), MetadataPolicy(default_classification=None))
    out = {r["arrival"]: r["content_reasons"] for r in apply_content_policy(env, policy).collect()}
    assert out == {1: ["required_label_missing"], 2: ["classification_required"], 3: []}


def test_encryption_round_trip_and_fresh_nonces(spark):
    raw = frame(spark, [message(i, "payments.x" if i % 2 else "orders.created", f"body-{i}".encode()) for i in range(20)])
    policy = EncryptionPolicy(rules=(EncryptionRule("payments.>"),), key_id="e1")
    enc = encrypt_payloads(normalize_messages(raw), keyring(spark), policy).cache()
    rows = enc.filter("encrypted").collect()
    assert len(rows) == 10 and len({r["cipher"]["nonce"] for r in rows}) == 10
    assert enc.filter(~F.col("encrypted")).filter(F.col("cipher").isNotNull()).count() == 0
    dec = decrypt_payloads(enc.filter("encrypted"), keyring(spark)).collect()
    assert all(r["decrypt_status"] == "ok" and bytes(r["plaintext"]) == bytes(r["data"]) for r in dec)
    again = encrypt_payloads(normalize_messages(raw), keyring(spark), policy).filter("encrypted").collect()
    assert {r["cipher"]["nonce"] for r in again}.isdisjoint({r["cipher"]["nonce"] for r in rows})
    rekeyed = rekey_payloads(enc.filter("encrypted"), keyring(spark), "e2")
    assert {r["cipher"]["key_id"] for r in rekeyed.collect()} == {"e2"}
    back = decrypt_payloads(rekeyed, keyring(spark)).collect()
    assert all(r["decrypt_status"] == "ok" and bytes(r["plaintext"]) == bytes(r["data"]) for r in back)
    tampered = enc.filter("encrypted").withColumn("cipher", F.col("cipher").withField("plaintext_size_bytes", F.lit(999).cast("long")))
    assert {r["decrypt_status"] for r in decrypt_payloads(tampered, keyring(spark)).collect()} == {"failed"}
    gone = enc.filter("encrypted").withColumn("cipher", F.col("cipher").withField("key_id", F.lit("retired")))
    assert {r["decrypt_status"] for r in decrypt_payloads(gone, keyring(spark)).collect()} == {"unknown_key"}


def _custody(spark, rows):
    env = with_payload_presence(with_message_metadata(normalize_messages(frame(spark, rows)), MetadataPolicy()))
    env = with_freshness(with_normalized_payload(env))
    return with_custody(with_metadata_snapshot(env), CustodyOptions())


def test_custody_hashes_laws(spark):
    h = "AB" * 32
    rows = [
        message(1, data=b'{"a":1}', headers=[("Nats-Msg-Id", "m"), ("X-Previous-Custody-Hash", f" {h} ")]),
        message(2, data=b'{"a":1}', headers=[("Nats-Msg-Id", "m"), ("X-Previous-Custody-Hash", f" {h} ")]),
        message(3, data=b'{"a":2}', headers=[("Nats-Msg-Id", "m"), ("X-Previous-Custody-Hash", f" {h} ")]),
        message(4, data=b'{"a":1}', headers=[("Nats-Msg-Id", "m"), ("X-Previous-Custody-Hash", "xyz")]),
    ]
    out = {r["arrival"]: r for r in _custody(spark, rows).collect()}
    assert out[1]["previous_record_hash"] == h.lower()
    assert out[1]["record_hash"] == out[2]["record_hash"] and out[1]["metadata_hash"] == out[2]["metadata_hash"]
    assert out[3]["payload_hash"] != out[1]["payload_hash"] and out[3]["record_hash"] != out[1]["record_hash"]
    assert out[4]["custody_status"] == "previous_hash_invalid" and out[4]["record_hash"] is None


def test_stored_custody_verifies_and_catches_tampering(spark, small):
    from eventledger.sources.tables import read_table

    stored = read_table(spark, small, "stored_events")
    ok = verify_custody(stored)
    assert ok.filter(~F.col("metadata_ok")).count() == 0
    tampered = stored.limit(5).withColumn("payload_json", F.concat(F.col("payload_json"), F.lit(" ")))
    assert verify_custody(tampered).filter(F.col("payload_ok") | F.col("record_ok")).count() == 0


def test_audit_chain_labels(spark):
    links = spark.createDataFrame(
        [("r", None), ("a", "r"), ("b", "a"), ("c", "a"), ("d", "gone")], "record_hash string, previous_record_hash string"
    )
    out = {r["record_hash"]: r["link"] for r in audit_chain(links).collect()}
    assert out == {"r": "root", "a": "linked", "b": "forked", "c": "forked", "d": "dangling"}
