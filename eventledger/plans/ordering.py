"""Ordering jobs: scopes, replay dry runs, lane order, spool drain order, inspection and redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators import ordering as O
from eventledger.plans import settings
from eventledger.plans.common import envelopes, table, with_metadata


def latest_per_subject(spark: SparkSession, base: str) -> DataFrame:
    """The latest message of each subject in scope (start from the last message per subject)."""
    env = envelopes(spark, base)
    return O.select_scope(env, ["orders.*", "payments.>"], start="last_per_subject").select("subject", "arrival", "stream_sequence")


def replay_range_dry_run(spark: SparkSession, base: str, start_time: str = "2026-03-10T00:00:00Z", max_messages: int = 500) -> DataFrame:
    """Counts and boundaries of a bounded backfill from one start time; nothing is written."""
    cand, sel = O.replay_selection(envelopes(spark, base), ["orders.>"], start_time=start_time, max_messages=max_messages)
    return O.replay_dry_run(cand, sel)


def priority_lane_order(spark: SparkSession, base: str) -> DataFrame:
    """Each fetched batch ordered by weighted round-robin over priority lanes."""
    env = with_metadata(envelopes(spark, base)).withColumn("batch_id", F.floor(F.col("arrival") / settings.LANE_BATCH).cast("long"))
    return O.weighted_fair_order(env.select("arrival", "batch_id", "priority"), settings.LANE_POLICY).select(
        "arrival", "batch_id", "lane", "position"
    )


def spool_drain_order(spark: SparkSession, base: str, max_records: int = 1000) -> DataFrame:
    """The next spool records to replay, most urgent first, then oldest."""
    spool = table(spark, base, "spool_records").filter(F.col("schema") == "spool-record")
    return O.drain_order(spool, "priority", max_records).select("record_name", "position", "priority_rank", "spooled_at_epoch_ns")


def message_inspection(spark: SparkSession, base: str, stream: str = "ORDERS") -> DataFrame:
    """A small redacted prefix of one stream, without payloads."""
    return O.inspect_messages(envelopes(spark, base), stream)


def message_redaction(spark: SparkSession, base: str) -> DataFrame:
    """The whole message table with sensitive header values masked and bodies replaced by size and hash."""
    return O.redact_messages(envelopes(spark, base))


# Reference SQL (DuckDB, tables as views under their names) stating what some of these jobs return.

SPOOL_DRAIN_ORDER_SQL = """
SELECT record_name, position::INTEGER AS position, priority_rank, spooled_at_epoch_ns FROM (
  SELECT *, row_number() OVER (ORDER BY priority_rank, spooled_at_epoch_ns, idempotency_key_sha256, record_name) AS position
  FROM spool_records WHERE schema = 'spool-record'
) WHERE position <= 1000
"""

LATEST_PER_SUBJECT_SQL = """
SELECT subject, arrival, stream_sequence FROM (
  SELECT subject, arrival, stream_sequence,
         row_number() OVER (PARTITION BY subject ORDER BY stream_sequence DESC, arrival) AS rn
  FROM broker_messages
  WHERE stream_sequence IS NOT NULL AND stream_sequence >= 0
    AND (regexp_full_match(subject, 'orders\\.[^.]*', 's') OR regexp_full_match(subject, 'payments\\..*', 's'))
) WHERE rn = 1
"""

REPLAY_RANGE_DRY_RUN_SQL = """
WITH c AS (
  SELECT stream, stream_sequence, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
  FROM broker_messages
  WHERE regexp_full_match(subject, 'orders\\..*', 's') AND stream_sequence IS NOT NULL AND stream_sequence >= 0
    AND timestamp >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
  GROUP BY stream, stream_sequence
), s AS (SELECT * FROM c ORDER BY stream_sequence, stream NULLS LAST LIMIT 500)
SELECT (SELECT COUNT(*) FROM c) AS matched, COUNT(*) AS selected, MIN(stream_sequence) AS first_sequence,
       MAX(stream_sequence) AS last_sequence, MIN(first_ts) AS first_time, MAX(last_ts) AS last_time
FROM s
"""
