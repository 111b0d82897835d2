"""Keyed-write jobs against the stored event table and destination outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.keys import with_idempotency_key
from eventledger.operators.merge import first_per_key, reconcile, resolve_duplicates
from eventledger.plans.common import envelopes, table, with_metadata, with_presence
from eventledger.plans.routing import routed
from eventledger.session import scratch_path
from eventledger.sinks.event_table import EventTable

KEY = ["stream_name", "stream_sequence"]


def _incoming(spark: SparkSession, base: str) -> DataFrame:
    env = with_metadata(envelopes(spark, base)).filter(F.col("stream").isNotNull() & F.col("stream_sequence").isNotNull())
    return env.select(
        F.col("stream").alias("stream_name"), "stream_sequence", "subject", "message_id", "priority",
        (F.unix_micros("received_at") * 1000).alias("received_at_epoch_ns"), "arrival",
    )


def _applied(spark: SparkSession, base: str, root: str, cols: list[str], update: list[str]) -> DataFrame:
    """``cols`` of the event table after the incoming messages, and the ``outcome`` of each position (null: not changed)."""
    events = EventTable(spark, f"{root}/events", table(spark, base, "stored_events"))
    batch = events.next_batch()
    events.apply_columns(batch, _incoming(spark, base).select("arrival", *cols), update)
    rows = events.read().select(*cols)
    no_position = F.col("stream_name").isNull() | F.col("stream_sequence").isNull()
    alike = first_per_key(rows.where(no_position), KEY, [c for c in cols if c not in KEY], cols)
    return rows.where(~no_position).unionByName(alike.select(*cols)).join(events.outcome_of(batch), KEY, "left")


def insert_ignore_events(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """New stream positions added to the event table; stored rows and first arrivals win."""
    cols = KEY + ["subject", "message_id", "received_at_epoch_ns"]
    rows = _applied(spark, base, root or scratch_path(spark, "insert-ignore"), cols, [])
    return rows.select(*cols, F.when(F.col("outcome") == "inserted", F.lit("incoming")).otherwise(F.lit("stored")).alias("source"))


def merge_events(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Upsert of incoming messages updating only priority and receive time; only what changes is written."""
    cols = KEY + ["subject", "message_id", "priority", "received_at_epoch_ns"]
    rows = _applied(spark, base, root or scratch_path(spark, "merge"), cols, ["priority", "received_at_epoch_ns"])
    return rows.select(*cols, F.coalesce("outcome", F.lit("unchanged")).alias("outcome"))


def duplicate_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Incoming messages labelled written or skipped against keys a document destination holds."""
    stored = table(spark, base, "stored_events").filter(F.col("stream_name").isNotNull() & F.col("stream_sequence").isNotNull())
    existing = stored.select(
        F.concat(F.lit("stream-sequence:"), F.col("stream_name"), F.lit(":"), F.col("stream_sequence").cast("string")).alias("idempotency_key")
    )
    incoming = with_idempotency_key(with_presence(envelopes(spark, base))).select("arrival", "idempotency_key")
    return resolve_duplicates(existing, incoming, "idempotency_key", "skip").select("arrival", "idempotency_key", "outcome")


def delivery_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per destination: selected but never committed (missing), committed but never selected (unexpected)."""
    r = with_idempotency_key(with_presence(routed(spark, base)))
    outcomes = table(spark, base, "delivery_outcomes")
    known = outcomes.select("idempotency_key").distinct()
    expected = (
        r.join(known, "idempotency_key", "left_semi")
        .select("idempotency_key", F.explode("targets").alias("t"))
        .select(F.col("t.sink").alias("sink"), "idempotency_key")
    )
    delivered = outcomes.filter(F.col("status") == "committed").select("sink", "idempotency_key")
    return reconcile(expected, delivered, ["sink", "idempotency_key"])
