"""The versioned audit snapshot of each message, as a nested struct written to JSON only at the end.

Fields are in alphabetical order at every level and nulls are kept, so ``to_json`` gives canonical text.
``for_hash=True`` builds the form that custody hashes: no store time, and age at store equal to age at
receive, so a verifier can recompute it from the stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.text import canonical_json

SNAPSHOT_VERSION = 1


def _seconds(us: Column) -> Column:
    return (us / F.lit(1_000_000.0)).cast("double")


def _epoch_ns(ts: Column) -> Column:
    return F.unix_micros(ts) * F.lit(1000)


def sorted_header_map(entries: Column) -> Column:
    return F.map_from_entries(F.array_sort(entries))


def snapshot_struct(stored_at: Column | None, for_hash: bool = False) -> Column:
    """Needs envelope, metadata, presence and freshness columns."""
    age_store = F.col("age_at_receive_us") if for_hash else F.col("age_at_store_us")
    freshness = F.struct(
        _seconds(F.col("age_at_receive_us")).alias("event_age_at_receive_seconds"),
        _seconds(age_store).alias("event_age_at_store_seconds"),
        _seconds(F.col("clock_skew_us")).alias("source_clock_skew_seconds"),
    )
    jetstream = F.struct(
        F.col("consumer").alias("consumer"),
        F.col("stream").alias("stream"),
        F.col("stream_sequence").alias("stream_sequence"),
        _epoch_ns(F.col("timestamp")).alias("timestamp_epoch_ns"),
    )
    metadata = F.struct(
        F.col("classification").alias("classification"),
        F.col("labels").alias("labels"),
        F.col("priority").alias("priority"),
    )
    payload = F.struct(
        F.col("delivered_size_bytes").alias("delivered_size_bytes"),
        F.col("payload_omitted").alias("omitted"),
        F.col("omitted_reason").alias("omitted_reason"),
        F.col("original_size_bytes").alias("original_size_bytes"),
        F.col("payload_present").alias("present"),
    )
    reserved = F.map_from_entries(
        F.array_sort(F.filter(F.col("header_entries"), lambda e: F.lower(e["key"]).startswith("nats-")))
    )
    ts_fields = [
        _epoch_ns(F.col("created_at")).alias("message_created_at_epoch_ns"),
        F.col("created_source").alias("message_created_at_source"),
        _epoch_ns(F.col("received_at")).alias("received_at_epoch_ns"),
    ]
    if not for_hash:
        ts_fields.append(_epoch_ns(stored_at).alias("stored_at_epoch_ns"))
    return F.struct(
        freshness.alias("freshness"),
        sorted_header_map(F.col("header_entries")).alias("headers"),
        jetstream.alias("jetstream"),
        F.col("message_id").alias("message_id"),
        metadata.alias("message_metadata"),
        F.lit(SNAPSHOT_VERSION).alias("metadata_version"),
        payload.alias("payload"),
        reserved.alias("reserved_headers"),
        F.col("subject").alias("subject"),
        F.struct(*ts_fields).alias("timestamps"),
    )


def with_metadata_snapshot(env: DataFrame, stored_at: Column | None = None) -> DataFrame:
    """Adds ``metadata_snapshot`` (struct) and ``metadata_for_hash`` (canonical JSON used by custody)."""
    stored = F.col("received_at") if stored_at is None else stored_at
    return env.withColumn("metadata_snapshot", snapshot_struct(stored, for_hash=False)).withColumn(
        "metadata_for_hash", canonical_json(snapshot_struct(stored, for_hash=True))
    )
