"""The 16-column event table row of each message.

Identity, labels joined with ``;`` (null when empty), four epoch-nanosecond times and five JSON
documents: payload, headers, audit snapshot with custody, context and security labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.text import canonical_json
from eventledger.operators.custody import CustodyOptions
from eventledger.operators.snapshot import sorted_header_map
from eventledger.sources.tables import EVENT_COLUMNS


def custody_struct(custody: CustodyOptions) -> Column:
    return F.struct(
        F.lit(custody.algorithm).alias("algorithm"),
        F.lit(custody.key_id).alias("key_id"),
        F.col("metadata_hash").alias("metadata_hash"),
        F.col("original_format").alias("payload_format"),
        F.col("payload_hash").alias("payload_hash"),
        F.col("previous_record_hash").alias("previous_record_hash"),
        F.col("record_hash").alias("record_hash"),
    )


def _security_json() -> Column:
    s = F.col("security_labels")
    doc = F.struct(
        s["classification"].alias("classification"),
        s["extensions"].alias("extensions"),
        s["handling_caveats"].alias("handling_caveats"),
        s["labels"].alias("labels"),
        s["originator"].alias("originator"),
        s["owner"].alias("owner"),
        s["policy_id"].alias("policy_id"),
        s["priority"].alias("priority"),
        s["profile"].alias("profile"),
        s["releasability"].alias("releasability"),
        s["retention_category"].alias("retention_category"),
    )
    return F.when(s["present"] & s["valid"], canonical_json(doc))


def to_event_rows(df: DataFrame, stored_at: Column, label_separator: str = ";", custody: CustodyOptions | None = CustodyOptions(),
                  keep: tuple[str, ...] = ("arrival",)) -> DataFrame:
    """Project prepared messages to event rows (plus the ``keep`` columns).

    ``custody`` are the options that the rows' hashes were made with; None leaves the hashes out.
    """
    snap = F.col("metadata_snapshot")
    if custody:
        snap = snap.withField("custody", custody_struct(custody))
    has_sec = "security_labels" in df.columns
    stored = F.greatest(stored_at, F.col("received_at"))
    cols = {
        "stream_name": F.col("stream"),
        "stream_sequence": F.col("stream_sequence"),
        "subject": F.col("subject"),
        "message_id": F.col("message_id"),
        "priority": F.col("priority"),
        "classification": F.col("classification"),
        "labels": F.when(F.size("labels") > 0, F.array_join("labels", label_separator)),
        "message_created_at_epoch_ns": F.unix_micros("created_at") * 1000,
        "jetstream_timestamp_epoch_ns": F.unix_micros("timestamp") * 1000,
        "received_at_epoch_ns": F.unix_micros("received_at") * 1000,
        "stored_at_epoch_ns": F.unix_micros(stored) * 1000,
        "payload_json": F.col("value_json"),
        "headers_json": F.to_json(sorted_header_map(F.col("header_entries"))),
        "metadata_json": canonical_json(snap.withField("timestamps", snap["timestamps"].withField("stored_at_epoch_ns", F.unix_micros(stored) * 1000))),
        "mission_metadata_json": F.col("context"),
        "security_labels_json": _security_json() if has_sec else F.lit(None).cast("string"),
    }
    return df.select(*keep, *[cols[c].alias(c) for c in EVENT_COLUMNS])
