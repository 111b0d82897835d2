"""Per-message jobs: normalization, presence, metadata, keys, payloads, freshness, context, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.functions.subjects import subject_matches
from eventledger.operators.context import with_context, with_security_labels
from eventledger.operators.freshness import with_freshness
from eventledger.operators.keys import with_business_key, with_idempotency_key
from eventledger.operators.payload import with_normalized_payload
from eventledger.plans.common import envelopes, stored_at, with_metadata, with_presence


def normalize_messages(spark: SparkSession, base: str) -> DataFrame:
    """Raw deliveries as envelopes: clean header map, message id, counters, redelivery flag."""
    return envelopes(spark, base).select(
        "arrival", "subject", "message_id", "headers", "stream", "stream_sequence",
        "consumer_sequence", "pending", "redelivered", "timestamp", "received_at",
    )


def payload_presence(spark: SparkSession, base: str) -> DataFrame:
    """Empty bodies told apart from bodies withheld by headers-only delivery."""
    return with_presence(envelopes(spark, base)).select(
        "arrival", "size_header", "size_header_malformed", "payload_present", "payload_omitted",
        "omitted_reason", "original_size_bytes", "delivered_size_bytes",
    )


def message_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Priority, classification and labels from headers, subject rules and defaults."""
    return with_metadata(envelopes(spark, base)).select("arrival", "priority", "classification", "labels")


def idempotency_keys(spark: SparkSession, base: str) -> DataFrame:
    """The key that makes destination writes safe to repeat."""
    return with_idempotency_key(with_presence(envelopes(spark, base))).select(
        "arrival", "idempotency_key", "unavailable_reason"
    )


def payload_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Bodies classified as JSON, text or bytes, wrapped when not JSON, and hashed."""
    return with_normalized_payload(envelopes(spark, base)).select(
        "arrival", "original_format", "wrapped", "value_json", "sha256", "size_bytes"
    )


def message_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Creation time, its source, and clamped ages at receive and store."""
    return with_freshness(envelopes(spark, base), stored_at()).select(
        "arrival", "created_at", "created_source", "header_malformed",
        "age_at_receive_us", "age_at_store_us", "clock_skew_us",
    )


def context_validation(spark: SparkSession, base: str) -> DataFrame:
    """Canonical context object of each message, or why it was rejected."""
    return with_context(envelopes(spark, base)).select(
        "arrival", "context", F.col("context_reason").alias("reason")
    )


def security_label_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Closed security-label profile per message, inheriting absent fields from message metadata."""
    df = with_security_labels(with_metadata(envelopes(spark, base)))
    s = F.col("security_labels")
    ok = s["present"] & s["valid"]
    return df.select(
        "arrival",
        s["valid"].alias("valid"),
        F.when(ok, s["classification"]).alias("classification"),
        F.when(ok, s["priority"]).alias("priority"),
        F.when(ok, s["labels"]).alias("labels"),
        F.when(ok, s["owner"]).alias("owner"),
        F.when(ok, s["releasability"]).alias("releasability"),
        F.when(ok, s["handling_caveats"]).alias("handling_caveats"),
    )


def business_keys(spark: SparkSession, base: str) -> DataFrame:
    """Order id taken from each order payload, with the reason when it is unusable."""
    env = envelopes(spark, base).filter(subject_matches(F.col("subject"), "orders.>"))
    return with_business_key(env, "order_id").select(
        "arrival", "business_key", F.col("business_key_reason").alias("reason")
    )


def headers_only_scope(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry messages without bodies: normalized headers and body size only."""
    env = envelopes(spark, base).filter(subject_matches(F.col("subject"), "telemetry.>"))
    return env.select("arrival", "subject", "headers", F.octet_length("data").cast("long").alias("size_bytes"))
