"""Shared loading steps of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.envelope import normalize_messages, with_payload_presence
from eventledger.operators.metadata import with_message_metadata
from eventledger.plans import settings
from eventledger.session import scratch_path
from eventledger.sinks.table import AppendTable
from eventledger.sources.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Normalized envelopes of the broker message log."""
    return normalize_messages(table(spark, base, "broker_messages"))


def with_metadata(env: DataFrame) -> DataFrame:
    return with_message_metadata(env, settings.METADATA_POLICY)


def with_presence(env: DataFrame) -> DataFrame:
    return with_payload_presence(env)


def stored_at() -> "F.Column":
    return F.col("received_at") + F.expr(f"INTERVAL {settings.STORE_DELAY_SECONDS} SECONDS")


def gated(spark: SparkSession, base: str, env: DataFrame | None = None) -> DataFrame:
    """Envelopes with metadata, presence, keys, context and every gate's verdict (``stage``/``reason``)."""
    from eventledger.operators.context import with_context
    from eventledger.operators.gates import apply_content_policy, apply_size_policy, verify_signatures, with_gate_verdict
    from eventledger.operators.keys import with_idempotency_key

    env = envelopes(spark, base) if env is None else env
    df = with_idempotency_key(with_presence(with_metadata(env)))
    df = with_context(df)
    df = verify_signatures(df, table(spark, base, "keyring"), settings.SIGNATURE_POLICY)
    df = apply_size_policy(df, settings.SIZE_LIMITS)
    df = apply_content_policy(df, settings.CONTENT_POLICY)
    return with_gate_verdict(df)


def rewritten(events: DataFrame, name: str) -> DataFrame:
    """Write the new state of an event table as one committed version, and read it back."""
    table = AppendTable(events.sparkSession, f"{scratch_path(events.sparkSession, name)}/events")
    table.append_batch(0, events)
    return table.read(events.schema).drop("batch_id")
