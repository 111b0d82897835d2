"""Payload-free lookups on stored events: lineage by context id, audit listings, point lookups."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINEAGE_FIELDS = ("correlation_id", "causation_id", "mission_id", "tasking_id", "track_id", "message_id", "subject")
CONTEXT_FIELDS = ("correlation_id", "causation_id", "mission_id", "tasking_id", "track_id")
MAX_LINEAGE_LIMIT = 1000


def context_string(json_col: Column, field: str) -> Column:
    """String value of a top-level field of a JSON object text, or null (non-objects and non-strings give null)."""
    v = F.try_parse_json(json_col)
    item = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(
        (F.schema_of_variant(v).startswith("OBJECT")) & (F.schema_of_variant(item) == F.lit("STRING")),
        F.try_variant_get(v, f"$.{field}", "string"),
    )


def lineage_order() -> list[Column]:
    """Oldest first; rows that tie in everything that a lookup shows can change places unseen."""
    shown = ["received_at_epoch_ns", "stream_sequence", "stored_at_epoch_ns", "stream_name", "message_id", "subject", "context_keys"]
    return [F.col(c).asc_nulls_last() for c in shown]


def context_keys() -> Column:
    """The sorted top-level keys of the context; none for an event without context."""
    keys = F.array_sort(F.json_object_keys(F.col("mission_metadata_json")))
    return F.coalesce(keys, F.array().cast("array<string>"))


def check_lookup(field: str, limit: int) -> None:
    """Fail for a field that can't be looked up, or a limit out of range."""
    if field not in LINEAGE_FIELDS:
        raise ValueError(f"field must be one of {LINEAGE_FIELDS}")
    if not 1 <= limit <= MAX_LINEAGE_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LINEAGE_LIMIT}")


def oldest(rows: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows with their ``position``, counted from 1."""
    # the window sees at most ``limit`` rows
    return rows.orderBy(*order).limit(limit).withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def lineage(stored: DataFrame, field: str, value: str, limit: int = 50, include_payload: bool = False) -> DataFrame:
    """Stored events sharing one id, oldest first, with sorted context keys; payload opt-in.

    This reads the whole table; ``sinks.lineage_index`` answers the same question from an index.
    """
    check_lookup(field, limit)
    if field in CONTEXT_FIELDS:
        cond = context_string(F.col("mission_metadata_json"), field) == F.lit(value)
        if re.fullmatch(r"[A-Za-z0-9_.:-]+", value):
            # a substring test can skip most rows before parsing, but not those that spell characters as escapes
            text = F.col("mission_metadata_json")
            cond = (text.contains(value) | text.contains("\\u")) & cond
    else:
        cond = F.col(field) == F.lit(value)
    cols = ["stream_name", "stream_sequence", "subject", "message_id", "received_at_epoch_ns", "stored_at_epoch_ns", "metadata_json"]
    if include_payload:
        cols.append("payload_json")
    found = stored.filter(cond).select(*cols, context_keys().alias("context_keys"))
    return oldest(found, [*lineage_order(), F.col("metadata_json").asc_nulls_last()], limit).drop("metadata_json")
