"""Store-and-forward spool: encrypted records of messages waiting for a destination, and their replay.

Only the key hash, priority rank and spool time stay clear; the whole record is AES-256-GCM encrypted.
A store batch that would pass the record or byte quota is refused whole as a temporary failure.
Replay validates, decrypts and rebuilds envelopes, writes them to the target in drain order, and only
then adds a tombstone per record; tombstoned records are never replayed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.functions.crypto import b64
from eventledger.operators.ordering import global_position, priority_rank
from eventledger.operators.protect import CIPHER_SCHEMA, EncryptionPolicy, decrypt_payloads, encrypt_payloads

SPOOL_SCHEMA = "spool-record"
SPOOL_VERSION = 1

RECORD_TYPE = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("format", T.StringType()), T.StructField("text", T.StringType()), T.StructField("base64", T.StringType()),
    ])),
    T.StructField("consumer", T.StringType()),
    T.StructField("consumer_sequence", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("idempotency_key", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("num_delivered", T.LongType()),
    T.StructField("pending", T.LongType()),
    T.StructField("priority", T.StringType()),
    T.StructField("received_at_epoch_ns", T.LongType()),
    T.StructField("reply", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("stream_sequence", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("timestamp_epoch_ns", T.LongType()),
])


class TemporaryFailure(RuntimeError):
    """The batch cannot be taken now; it will be retried whole."""


@dataclass(frozen=True)
class SpoolLimits:
    max_records: int | None = None
    max_bytes: int | None = None


def record_json(columns: list[str]) -> Column:
    """The spooled record (clear form) as JSON: every field of the envelope, of which some may be left out of ``columns``."""
    data = F.when(
        F.is_valid_utf8(F.col("data")),
        F.struct(F.lit("utf8").alias("format"), F.col("data").cast("string").alias("text"), F.lit(None).cast("string").alias("base64")),
    ).otherwise(F.struct(F.lit("base64").alias("format"), F.lit(None).cast("string").alias("text"), b64(F.col("data")).alias("base64")))
    rec = F.struct(
        F.col("consumer").alias("consumer"),
        F.col("consumer_sequence").alias("consumer_sequence"),
        data.alias("data"),
        *[F.col(c).alias(c) for c in ("domain", "num_delivered", "pending", "reply") if c in columns],
        F.map_from_entries(F.array_sort(F.col("header_entries"))).alias("headers"),
        F.col("idempotency_key").alias("idempotency_key"),
        F.col("message_id").alias("message_id"),
        F.col("priority").alias("priority"),
        (F.unix_micros("received_at") * 1000).alias("received_at_epoch_ns"),
        F.col("stream").alias("stream"),
        F.col("stream_sequence").alias("stream_sequence"),
        F.col("subject").alias("subject"),
        (F.unix_micros("timestamp") * 1000).alias("timestamp_epoch_ns"),
    )
    return F.to_json(rec)


def new_spool_records(df: DataFrame, existing: DataFrame, keyring: DataFrame, key_id: str, spooled_at: Column, encrypt: bool = True) -> DataFrame:
    """Spool rows for keys not already spooled (first arrival per key); needs envelope, metadata and keys."""
    keyed = df.filter(F.col("idempotency_key").isNotNull()).withColumn("idempotency_key_sha256", F.sha2(F.encode("idempotency_key", "UTF-8"), 256))
    firsts = keyed.groupBy("idempotency_key_sha256").agg(F.min("arrival").alias("_first"))
    keyed = keyed.join(firsts, "idempotency_key_sha256").filter(F.col("arrival") == F.col("_first")).drop("_first")
    new = keyed.join(existing.select("idempotency_key_sha256").distinct(), "idempotency_key_sha256", "left_anti")
    new = new.withColumn("_record", F.encode(record_json(new.columns), "UTF-8"))
    if encrypt:
        new = encrypt_payloads(new, keyring, EncryptionPolicy(key_id=key_id, encrypt_unmatched=True), plaintext="_record")
        body = F.to_json("cipher")
    else:
        new = new.withColumn("encrypted", F.lit(False))
        body = F.col("_record").cast("string")
    at = F.unix_micros(spooled_at) * 1000
    return new.select(
        F.concat(F.lpad(at.cast("string"), 20, "0"), F.lit("-"), F.substring("idempotency_key_sha256", 1, 16), F.lit(".json")).alias("record_name"),
        F.lit(SPOOL_SCHEMA).alias("schema"),
        F.lit(SPOOL_VERSION).alias("schema_version"),
        F.col("encrypted"),
        "idempotency_key_sha256",
        priority_rank(F.col("priority")).alias("priority_rank"),
        at.alias("spooled_at_epoch_ns"),
        F.when(F.col("encrypted"), body).alias("encrypted_record"),
        F.when(~F.col("encrypted"), F.col("_record").cast("string")).alias("record"),
        "arrival",
    )


def check_quota(existing: DataFrame, new: DataFrame, limits: SpoolLimits) -> None:
    """Refuse the whole batch when it would pass the record or byte quota."""
    if limits.max_records is None and limits.max_bytes is None:
        return
    size = F.coalesce(F.octet_length("encrypted_record"), F.octet_length("record"), F.lit(0))
    e = existing.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    n = new.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    if limits.max_records is not None and (e["n"] or 0) + (n["n"] or 0) > limits.max_records:
        raise TemporaryFailure("spool record quota would be exceeded")
    if limits.max_bytes is not None and (e["b"] or 0) + (n["b"] or 0) > limits.max_bytes:
        raise TemporaryFailure("spool byte quota would be exceeded")


def open_spool(spool: DataFrame, keyring: DataFrame) -> DataFrame:
    """Validate and decrypt spool records; adds ``status`` and ``rec`` (the parsed clear record).

    status: ``invalid`` (schema, version or record shape), ``unknown_key``, ``decrypt_failed`` or ``replayable``.
    """
    cipher = F.from_json(F.col("encrypted_record"), CIPHER_SCHEMA)
    df = spool.withColumn("cipher", F.when(F.col("encrypted"), cipher))
    df = decrypt_payloads(df, keyring, "cipher")
    clear = F.when(F.col("encrypted"), F.col("plaintext").cast("string")).otherwise(F.col("record"))
    shape_ok = F.col("_rec").isNotNull() & F.col("_rec.subject").isNotNull() & F.col("_rec.idempotency_key").isNotNull()
    df = df.withColumn("_clear", clear).withColumn("_rec", F.when(F.try_parse_json(F.col("_clear")).isNotNull(), F.from_json(F.col("_clear"), RECORD_TYPE)))
    header_ok = (F.col("schema") == SPOOL_SCHEMA) & (F.col("schema_version") == SPOOL_VERSION)
    enc_ok = ~F.col("encrypted") | F.col("cipher").isNotNull()
    status = (
        F.when(~header_ok | ~enc_ok, F.lit("invalid"))
        .when(F.col("encrypted") & (F.col("decrypt_status") == "unknown_key"), F.lit("unknown_key"))
        .when(F.col("encrypted") & (F.col("decrypt_status") != "ok"), F.lit("decrypt_failed"))
        .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("invalid"))
        .otherwise(F.lit("replayable"))
    )
    return df.withColumn("status", status).withColumn("rec", F.col("_rec")).drop("_clear", "_rec", "plaintext", "decrypt_status", "cipher")


def rebuild_messages(opened: DataFrame) -> DataFrame:
    """Raw-message rows (broker log schema) of replayable spool records; ``arrival`` is the drain position."""
    r = F.col("rec")
    data = F.when(r["data"]["format"] == "base64", F.unbase64(r["data"]["base64"])).otherwise(F.encode(r["data"]["text"], "UTF-8"))

    def at(ns: Column) -> Column:
        return F.timestamp_micros(F.floor(ns / 1000).cast("long"))

    return opened.select(
        F.col("position").alias("arrival"),
        r["subject"].alias("subject"),
        data.alias("data"),
        F.transform(F.map_entries(F.coalesce(r["headers"], F.create_map().cast("map<string,string>"))), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))).alias("headers"),
        r["stream"].alias("stream"),
        r["consumer"].alias("consumer"),
        r["stream_sequence"].alias("stream_sequence"),
        r["consumer_sequence"].alias("consumer_sequence"),
        r["num_delivered"].alias("num_delivered"),
        r["pending"].alias("pending"),
        at(r["timestamp_epoch_ns"]).alias("timestamp"),
        r["reply"].alias("reply"),
        r["domain"].alias("domain"),
        at(r["received_at_epoch_ns"]).alias("received_at"),
        "record_name",
    )


def drain_positions(opened: DataFrame) -> DataFrame:
    """``position`` in drain order (rank, spool time, key hash, name) for replayable records, else null."""
    order = [F.col("priority_rank"), F.col("spooled_at_epoch_ns"), F.col("idempotency_key_sha256"), F.col("record_name")]
    ok = opened.filter(F.col("status") == "replayable")
    positioned = global_position(ok, order)
    rest = opened.filter(F.col("status") != "replayable").withColumn("position", F.lit(None).cast("long"))
    return positioned.unionByName(rest)
