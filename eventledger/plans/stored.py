"""Jobs over the stored event table: lineage, audit listings, compaction, custody checks and chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.custody import audit_chain, custody_links, verify_custody
from eventledger.operators.lookup import lineage
from eventledger.operators.merge import compact_event_table
from eventledger.operators.walk import walk_to_start
from eventledger.plans.common import rewritten, table

LISTING_COLUMNS = [
    "stream_name", "stream_sequence", "subject", "message_id", "priority", "classification", "labels",
    "received_at_epoch_ns", "stored_at_epoch_ns",
]


def query_lineage(spark: SparkSession, base: str, field: str = "correlation_id", value: str = "corr-s0001", limit: int = 50) -> DataFrame:
    """Stored events sharing one correlation id, oldest first, with context keys and no payload."""
    return lineage(table(spark, base, "stored_events"), field, value, limit).select(
        "position", "stream_name", "stream_sequence", "subject", "message_id", "received_at_epoch_ns", "context_keys"
    )


def classification_audit_listing(spark: SparkSession, base: str, classification: str = "restricted") -> DataFrame:
    """Payload-free listing of one classification in stream sequence order."""
    s = table(spark, base, "stored_events")
    return s.filter(F.col("classification") == F.lit(classification)).select(*LISTING_COLUMNS).orderBy(
        F.col("stream_name").asc_nulls_last(), F.col("stream_sequence").asc_nulls_last(), F.col("stored_at_epoch_ns").asc_nulls_last()
    )


def event_point_lookup(spark: SparkSession, base: str, stream: str = "ORDERS", sequence: int = 5) -> DataFrame:
    """The stored event(s) at one stream position, payload excluded, with the custody record hash."""
    s = table(spark, base, "stored_events")
    return s.filter((F.col("stream_name") == F.lit(stream)) & (F.col("stream_sequence") == F.lit(sequence))).select(
        "stream_name", "stream_sequence", "subject", "message_id", "classification", "received_at_epoch_ns",
        "stored_at_epoch_ns", F.get_json_object("metadata_json", "$.custody.record_hash").alias("custody_record_hash"),
    )


def event_table_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The event table compacted to one row per stream position, keeping the first write."""
    return rewritten(compact_event_table(table(spark, base, "stored_events")), "compaction")


def custody_verification(spark: SparkSession, base: str) -> DataFrame:
    """Which stored events still match their custody hashes."""
    return verify_custody(table(spark, base, "stored_events")).select(
        "stream_name", "stream_sequence", "stored_at_epoch_ns", "payload_ok", "metadata_ok", "record_ok"
    )


def custody_chain_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each custody link labelled root, linked, dangling or forked."""
    return audit_chain(custody_links(table(spark, base, "stored_events")))


def custody_chain_walk(spark: SparkSession, base: str) -> DataFrame:
    """Each custody record's chain start (root or dangling) and its distance from it."""
    links = custody_links(table(spark, base, "stored_events"))
    walked = walk_to_start(links.select(F.col("record_hash").alias("node"), F.col("previous_record_hash").alias("parent")))
    return walked.select(
        F.col("node").alias("record_hash"), F.col("start").alias("start_hash"), "start_kind", "distance"
    )


# Reference SQL (DuckDB, tables as views under their names) stating what some of these jobs return.

CLASSIFICATION_AUDIT_LISTING_SQL = """
SELECT stream_name, stream_sequence, subject, message_id, priority, classification, labels,
       received_at_epoch_ns, stored_at_epoch_ns
FROM stored_events
WHERE classification = 'restricted'
ORDER BY stream_name NULLS LAST, stream_sequence NULLS LAST, stored_at_epoch_ns NULLS LAST
"""

EVENT_POINT_LOOKUP_SQL = """
SELECT stream_name, stream_sequence, subject, message_id, classification, received_at_epoch_ns, stored_at_epoch_ns,
       json_extract_string(metadata_json, '$.custody.record_hash') AS custody_record_hash
FROM stored_events
WHERE stream_name = 'ORDERS' AND stream_sequence = 5
"""

CUSTODY_CHAIN_AUDIT_SQL = """
WITH l AS (
  SELECT json_extract_string(metadata_json, '$.custody.record_hash') AS record_hash,
         MIN(json_extract_string(metadata_json, '$.custody.previous_record_hash')) AS previous_record_hash
  FROM stored_events
  WHERE json_extract_string(metadata_json, '$.custody.record_hash') IS NOT NULL
  GROUP BY 1
), c AS (
  SELECT previous_record_hash AS parent, COUNT(DISTINCT record_hash) AS children
  FROM l WHERE previous_record_hash IS NOT NULL GROUP BY 1
)
SELECT l.record_hash, l.previous_record_hash,
       CASE WHEN l.previous_record_hash IS NULL THEN 'root'
            WHEN NOT EXISTS (SELECT 1 FROM l AS p WHERE p.record_hash = l.previous_record_hash) THEN 'dangling'
            WHEN c.children >= 2 THEN 'forked'
            ELSE 'linked' END AS link
FROM l LEFT JOIN c ON c.parent = l.previous_record_hash
"""

EVENT_TABLE_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY stream_name, stream_sequence
    ORDER BY stored_at_epoch_ns NULLS FIRST, metadata_json NULLS FIRST, subject NULLS FIRST, message_id NULLS FIRST,
             priority NULLS FIRST, classification NULLS FIRST, labels NULLS FIRST, message_created_at_epoch_ns NULLS FIRST,
             jetstream_timestamp_epoch_ns NULLS FIRST, received_at_epoch_ns NULLS FIRST, payload_json NULLS FIRST,
             headers_json NULLS FIRST, mission_metadata_json NULLS FIRST, security_labels_json NULLS FIRST) AS rn
  FROM stored_events
  WHERE stream_name IS NOT NULL AND stream_sequence IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM stored_events WHERE stream_name IS NULL OR stream_sequence IS NULL
"""

QUERY_LINEAGE_SQL = """
WITH m AS (
  SELECT *, CASE WHEN json_valid(mission_metadata_json) THEN mission_metadata_json END AS j
  FROM stored_events
), hits AS (
  SELECT * FROM m
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.correlation_id') = 'VARCHAR'
    AND json_extract_string(j, '$.correlation_id') = 'corr-s0001'
  ORDER BY received_at_epoch_ns NULLS LAST, stream_sequence NULLS LAST, stored_at_epoch_ns NULLS LAST,
           stream_name NULLS LAST, message_id NULLS LAST, subject, list_sort(json_keys(j)), metadata_json NULLS LAST
  LIMIT 50
)
SELECT row_number() OVER (ORDER BY received_at_epoch_ns NULLS LAST, stream_sequence NULLS LAST, stored_at_epoch_ns NULLS LAST,
                                   stream_name NULLS LAST, message_id NULLS LAST, subject, list_sort(json_keys(j)),
                                   metadata_json NULLS LAST)::INTEGER AS position,
       stream_name, stream_sequence, subject, message_id, received_at_epoch_ns,
       list_sort(json_keys(j)) AS context_keys
FROM hits
ORDER BY position
"""
