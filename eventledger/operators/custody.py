"""Tamper-evident custody: hashes of the payload, the audit snapshot and a record linking both to the
previous record; verification of stored events; and the audit of links between records.

Hash inputs are canonical JSON built with ``to_json`` over structs whose fields are in alphabetical
order (nulls kept), so the writer and the verifier share one expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.text import canonical_json, strip_ws
from eventledger.functions.udfs import stored_metadata_for_hash
from eventledger.operators.envelope import header

PREVIOUS_HASH_HEADER = "X-Previous-Custody-Hash"


@dataclass(frozen=True)
class CustodyOptions:
    algorithm: str = "sha256"  # or sha512
    key_id: str = "custody-2026"
    schema: str = "custody-record"
    schema_version: int = 1
    hash_payload: bool = True
    hash_metadata: bool = True


def _digest(text: Column, algorithm: str) -> Column:
    bits = 512 if algorithm == "sha512" else 256
    return F.sha2(F.encode(text, "UTF-8"), bits)


def record_document(opts: CustodyOptions, payload_hash: Column, metadata_hash: Column, previous: Column,
                    subject: Column, stream: Column, sequence: Column, message_id: Column,
                    algorithm: Column | None = None, key_id: Column | None = None) -> Column:
    doc = F.struct(
        (F.lit(opts.algorithm) if algorithm is None else algorithm).alias("algorithm"),
        (F.lit(opts.key_id) if key_id is None else key_id).alias("key_id"),
        message_id.alias("message_id"),
        metadata_hash.alias("metadata_hash"),
        payload_hash.alias("payload_hash"),
        previous.alias("previous_record_hash"),
        F.lit(opts.schema).alias("schema"),
        F.lit(opts.schema_version).alias("schema_version"),
        stream.alias("stream"),
        sequence.alias("stream_sequence"),
        subject.alias("subject"),
    )
    return canonical_json(doc)


def with_custody(env: DataFrame, opts: CustodyOptions, snapshot_col: str = "metadata_for_hash") -> DataFrame:
    """Adds ``custody_status``, ``previous_record_hash``, ``payload_hash``, ``metadata_hash``, ``record_hash``.

    Needs ``value_json`` (normalized payload) and a canonical snapshot column without store times.
    """
    prev_raw = strip_ws(header(PREVIOUS_HASH_HEADER))
    prev_blank = prev_raw.isNull() | (prev_raw == F.lit(""))
    prev_ok = prev_raw.rlike("^([0-9A-Fa-f]{64}|[0-9A-Fa-f]{128})$")
    status = F.when(prev_blank | prev_ok, F.lit("ok")).otherwise(F.lit("previous_hash_invalid"))
    df = env.withColumn("custody_status", status).withColumn(
        "previous_record_hash", F.when(prev_blank, F.lit(None).cast("string")).when(prev_ok, F.lower(prev_raw))
    )
    ok = F.col("custody_status") == "ok"
    ph = _digest(F.col("value_json"), opts.algorithm) if opts.hash_payload else F.lit(None).cast("string")
    mh = _digest(F.col(snapshot_col), opts.algorithm) if opts.hash_metadata else F.lit(None).cast("string")
    df = df.withColumn("payload_hash", F.when(ok, ph)).withColumn("metadata_hash", F.when(ok, mh))
    rec = record_document(
        opts, F.col("payload_hash"), F.col("metadata_hash"), F.col("previous_record_hash"),
        F.col("subject"), F.col("stream"), F.col("stream_sequence"), F.col("message_id"),
    )
    return df.withColumn("record_hash", F.when(ok, _digest(rec, opts.algorithm)))


def _custody_field(name: str) -> Column:
    return F.get_json_object(F.col("metadata_json"), f"$.custody.{name}")


def verify_custody(stored: DataFrame, opts: CustodyOptions = CustodyOptions()) -> DataFrame:
    """Recompute the three hashes of stored events; adds ``payload_ok``, ``metadata_ok``, ``record_ok``.

    The snapshot is re-hashed as it was at write time: no custody block, no store time, and age at store
    equal to age at receive.
    """
    c = _custody_field
    alg = c("algorithm")
    bits = F.when(alg == "sha512", 512).otherwise(256)
    df = stored.withColumn("_meta_text", stored_metadata_for_hash(F.col("metadata_json")))
    ph = F.when(bits == 512, F.sha2(F.encode("payload_json", "UTF-8"), 512)).otherwise(F.sha2(F.encode("payload_json", "UTF-8"), 256))
    mh = F.when(bits == 512, F.sha2(F.encode("_meta_text", "UTF-8"), 512)).otherwise(F.sha2(F.encode("_meta_text", "UTF-8"), 256))
    df = df.withColumn("_ph", ph).withColumn("_mh", mh)
    rec = record_document(
        opts, F.col("_ph"), F.col("_mh"), c("previous_record_hash"),
        F.col("subject"), F.col("stream_name"), F.col("stream_sequence"), F.col("message_id"),
        algorithm=alg, key_id=c("key_id"),
    )
    rh = F.when(bits == 512, F.sha2(F.encode(rec, "UTF-8"), 512)).otherwise(F.sha2(F.encode(rec, "UTF-8"), 256))
    return (
        df.withColumn("payload_ok", F.coalesce(F.col("_ph") == c("payload_hash"), F.lit(False)))
        .withColumn("metadata_ok", F.coalesce(F.col("_mh") == c("metadata_hash"), F.lit(False)))
        .withColumn("record_ok", F.coalesce(rh == c("record_hash"), F.lit(False)))
        .drop("_meta_text", "_ph", "_mh")
    )


def custody_links(stored: DataFrame) -> DataFrame:
    """Distinct ``(record_hash, previous_record_hash)`` of stored events (rows without a record hash dropped)."""
    c = _custody_field
    return (
        stored.select(c("record_hash").alias("record_hash"), c("previous_record_hash").alias("previous_record_hash"))
        .filter(F.col("record_hash").isNotNull())
        .groupBy("record_hash")
        .agg(F.min("previous_record_hash").alias("previous_record_hash"))
    )


def audit_chain(links: DataFrame) -> DataFrame:
    """Label each link ``root``, ``linked``, ``dangling`` or ``forked``."""
    parents = links.select(F.col("record_hash").alias("_parent"))
    children = links.filter(F.col("previous_record_hash").isNotNull()).groupBy(F.col("previous_record_hash").alias("_p")).agg(
        F.count_distinct("record_hash").alias("_children")
    )
    df = links.join(parents, links["previous_record_hash"] == parents["_parent"], "left").join(
        children, links["previous_record_hash"] == children["_p"], "left"
    )
    link = (
        F.when(F.col("previous_record_hash").isNull(), F.lit("root"))
        .when(F.col("_parent").isNull(), F.lit("dangling"))
        .when(F.col("_children") >= 2, F.lit("forked"))
        .otherwise(F.lit("linked"))
    )
    return df.select("record_hash", "previous_record_hash", link.alias("link"))
