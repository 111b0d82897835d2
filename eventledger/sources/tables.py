"""Declared schemas of the tables this engine reads and writes, and a reader that never infers.

Every table lives as ``{base}/{name}.parquet``.  Reading with the declared schema keeps plans stable
when files are added, lets Parquet prune columns, and makes a streaming read possible on the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HEADER_ENTRY = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
HEADER_ENTRIES = T.ArrayType(HEADER_ENTRY)
TARGET = T.StructType([T.StructField("sink", T.StringType()), T.StructField("required", T.BooleanType())])

BROKER_MESSAGES = T.StructType(
    [
        T.StructField("arrival", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("headers", HEADER_ENTRIES),
        T.StructField("stream", T.StringType()),
        T.StructField("consumer", T.StringType()),
        T.StructField("stream_sequence", T.LongType()),
        T.StructField("consumer_sequence", T.LongType()),
        T.StructField("num_delivered", T.LongType()),
        T.StructField("pending", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reply", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EVENT_COLUMNS = [
    "stream_name",
    "stream_sequence",
    "subject",
    "message_id",
    "priority",
    "classification",
    "labels",
    "message_created_at_epoch_ns",
    "jetstream_timestamp_epoch_ns",
    "received_at_epoch_ns",
    "stored_at_epoch_ns",
    "payload_json",
    "headers_json",
    "metadata_json",
    "mission_metadata_json",
    "security_labels_json",
]
_EVENT_LONGS = {
    "stream_sequence",
    "message_created_at_epoch_ns",
    "jetstream_timestamp_epoch_ns",
    "received_at_epoch_ns",
    "stored_at_epoch_ns",
}
STORED_EVENTS = T.StructType(
    [T.StructField(c, T.LongType() if c in _EVENT_LONGS else T.StringType()) for c in EVENT_COLUMNS]
)

PAYLOAD_PRESENCE = T.StructType(
    [
        T.StructField("present", T.BooleanType()),
        T.StructField("omitted", T.BooleanType()),
        T.StructField("omitted_reason", T.StringType()),
        T.StructField("original_size_bytes", T.LongType()),
        T.StructField("delivered_size_bytes", T.LongType()),
        T.StructField("size_header", T.StringType()),
        T.StructField("size_header_malformed", T.BooleanType()),
    ]
)

DEAD_LETTERS = T.StructType(
    [
        T.StructField("dead_lettered_at", T.TimestampType()),
        T.StructField("subject", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("consumer", T.StringType()),
        T.StructField("stream_sequence", T.LongType()),
        T.StructField("consumer_sequence", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("classification", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("redelivered", T.BooleanType()),
        T.StructField("pending", T.LongType()),
        T.StructField("idempotency_key", T.StringType()),
        T.StructField("idempotency_key_unavailable_reason", T.StringType()),
        T.StructField("payload", PAYLOAD_PRESENCE),
        T.StructField("stage", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headers", HEADER_ENTRIES),
        T.StructField("payload_base64", T.StringType()),
        T.StructField("payload_unavailable_reason", T.StringType()),
    ]
)

SPOOL_RECORDS = T.StructType(
    [
        T.StructField("record_name", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("schema_version", T.IntegerType()),
        T.StructField("encrypted", T.BooleanType()),
        T.StructField("idempotency_key_sha256", T.StringType()),
        T.StructField("priority_rank", T.IntegerType()),
        T.StructField("spooled_at_epoch_ns", T.LongType()),
        T.StructField("encrypted_record", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)

DELIVERY_OUTCOMES = T.StructType(
    [
        T.StructField("outcome_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("sink", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("idempotency_key", T.StringType()),
        T.StructField("required", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("write_outcome", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("elapsed_ms", T.DoubleType()),
    ]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("stat", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    ]
)

ADVISORIES = T.StructType(
    [
        T.StructField("arrival", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

KEYRING = T.StructType(
    [
        T.StructField("key_id", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("secret", T.BinaryType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

ROUTE_RULES = T.StructType(
    [
        T.StructField("route_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("subject_pattern", T.StringType()),
        T.StructField("priorities", T.ArrayType(T.StringType())),
        T.StructField("classifications", T.ArrayType(T.StringType())),
        T.StructField("labels_all", T.ArrayType(T.StringType())),
        T.StructField("labels_any", T.ArrayType(T.StringType())),
        T.StructField("labels_none", T.ArrayType(T.StringType())),
        T.StructField("targets", T.ArrayType(TARGET)),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "broker_messages": BROKER_MESSAGES,
    "stored_events": STORED_EVENTS,
    "dead_letters": DEAD_LETTERS,
    "spool_records": SPOOL_RECORDS,
    "delivery_outcomes": DELIVERY_OUTCOMES,
    "metric_samples": METRIC_SAMPLES,
    "advisories": ADVISORIES,
    "keyring": KEYRING,
    "route_rules": ROUTE_RULES,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` with its declared schema (no inference, no sampling)."""
    from eventledger.session import ship_package

    ship_package(spark)  # Python workers of this application can import the package (once per app)
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base, name))
    return df
