"""Idempotency keys and business keys.

The idempotency key makes every destination write safe to repeat: a redelivery gets the same key as
the original.  Default order: stream position, then message id, then a hash of subject and body (refused
when the body was withheld).  A strategy can be forced; a missing input then leaves the key null with a
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.udfs import business_key

STRATEGIES = ("default", "stream_sequence", "message_id", "payload_sha256")


def with_idempotency_key(env: DataFrame, strategy: str = "default", prefix: str = "") -> DataFrame:
    """Adds ``idempotency_key`` and ``unavailable_reason`` (needs payload presence columns)."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown key strategy {strategy!r}")
    pos_ok = F.col("stream").isNotNull() & F.col("stream_sequence").isNotNull()
    by_pos = F.when(pos_ok, F.concat(F.lit("stream-sequence:"), F.col("stream"), F.lit(":"), F.col("stream_sequence").cast("string")))
    by_id = F.when(F.col("message_id").isNotNull(), F.concat(F.lit("message-id:"), F.col("message_id")))
    data = F.coalesce(F.col("data"), F.lit(b"").cast("binary"))
    by_hash = F.when(
        ~F.col("payload_omitted"),
        F.concat(F.lit("payload-sha256:"), F.col("subject"), F.lit(":"), F.sha2(data, 256)),
    )
    if strategy == "default":
        key = F.coalesce(by_pos, by_id, by_hash)
        reason = F.when(key.isNull(), F.lit("payload_omitted"))
    elif strategy == "stream_sequence":
        key, reason = by_pos, F.when(by_pos.isNull(), F.lit("stream_metadata_missing"))
    elif strategy == "message_id":
        key, reason = by_id, F.when(by_id.isNull(), F.lit("message_id_missing"))
    else:
        key, reason = by_hash, F.when(by_hash.isNull(), F.lit("payload_omitted"))
    if prefix:
        key = F.concat(F.lit(prefix), key)
    return env.withColumn("idempotency_key", key).withColumn("unavailable_reason", reason)


def with_business_key(env: DataFrame, path: str) -> DataFrame:
    """Adds ``business_key`` and ``business_key_reason`` from a dotted path in a strict-JSON object body."""
    return (
        env.withColumn("_bk", business_key(F.col("data"), path))
        .withColumn("business_key", F.col("_bk.key"))
        .withColumn("business_key_reason", F.col("_bk.reason"))
        .drop("_bk")
    )
