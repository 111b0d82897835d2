"""Ingest jobs: custody hashes, snapshots, event rows, the full batch ingest, bounded backfill,
dead-letter replay, and ingest with a user stage.

Jobs that write take their working folders under the session's checkpoint location (the cluster's
shared ``spark.checkpoint.dir``) and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.envelope import MESSAGE_ID_HEADERS
from eventledger.operators.ordering import replay_selection
from eventledger.operators.pipeline import IngestConfig, prepare
from eventledger.plans import settings
from eventledger.plans.common import envelopes, table
from eventledger.session import scratch_path
from eventledger.sinks.event_rows import to_event_rows
from eventledger.sinks.event_table import EventTable
from eventledger.sinks.lineage_index import LineageIndex
from eventledger.sinks.newest_state import NewestPerKey
from eventledger.sinks.routed_tables import RoutedTables
from eventledger.sinks.table import AppendTable
from eventledger.sources.tables import BROKER_MESSAGES
from eventledger.streaming.ingest import Destination, EventDestination, IngestJob

COMPARED = ["stream_name", "stream_sequence", "subject", "message_id", "priority", "classification", "labels", "received_at_epoch_ns"]


def prepared(spark: SparkSession, base: str) -> DataFrame:
    return prepare(table(spark, base, "broker_messages"), table(spark, base, "keyring"), settings.INGEST)


def custody_hashes(spark: SparkSession, base: str) -> DataFrame:
    """Payload, snapshot and record hashes of each message, with its validated previous-record link."""
    return prepared(spark, base).select(
        "arrival", F.col("custody_status").alias("status"), "previous_record_hash", "payload_hash", "metadata_hash", "record_hash"
    )


def metadata_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each message's versioned audit snapshot (JSON), and the form its custody hash covers."""
    return prepared(spark, base).select(
        "arrival", F.to_json("metadata_snapshot", {"ignoreNullFields": "false"}).alias("metadata_json"), "metadata_for_hash"
    )


def event_row_projection(spark: SparkSession, base: str) -> DataFrame:
    """Messages mapped to the 16 columns of the event table."""
    return to_event_rows(prepared(spark, base), settings.INGEST.stored_at(), custody=settings.INGEST.custody)


def run_ingest(spark: SparkSession, base: str, raw: DataFrame, name: str, cfg=None, batches: list | None = None) -> tuple[DataFrame, DataFrame, IngestJob]:
    """Ingest ``raw`` (one batch, or the given list of batches) on top of the stored event table.

    Returns the final event table, the dead-letter table and the job.
    """
    root = scratch_path(spark, name)
    tbl = EventTable(spark, f"{root}/events", table(spark, base, "stored_events"))
    dl = AppendTable(spark, f"{root}/dead_letters")
    job = IngestJob(spark, tbl, dl, table(spark, base, "keyring"), cfg or settings.INGEST)
    for i, b in enumerate(batches or [raw]):
        job.run_batch(b, i)
    return tbl.read(), dl.read(), job


def ingest_event_table(spark: SparkSession, base: str) -> DataFrame:
    """Full ingest run: the message log normalized, gated, hashed and merged into the event table."""
    events, _dl, _job = run_ingest(spark, base, table(spark, base, "broker_messages"), "ingest")
    return events.select(*COMPARED)


def indexed_lineage(spark: SparkSession, base: str, field: str = "correlation_id", value: str = "corr-s0001", limit: int = 50,
                    root: str | None = None) -> DataFrame:
    """Ingest into an event table that is indexed by id, then the events of one flow, oldest first, from the index alone."""
    root = root or scratch_path(spark, "indexed-ingest")
    index = LineageIndex(spark, f"{root}/lineage")
    events = EventTable(spark, f"{root}/events", table(spark, base, "stored_events"), index=index)
    ingest_into(spark, base, EventDestination(events, settings.INGEST), root, batch_id=events.next_batch())
    return index.find(field, value, limit).select(
        "position", "stream_name", "stream_sequence", "subject", "message_id", "received_at_epoch_ns", "context_keys"
    )


def range_backfill(spark: SparkSession, base: str, start_time: str = "2026-03-10T00:00:00Z", max_messages: int = 500) -> DataFrame:
    """A bounded range of the log, from one start time, replayed through the normal ingest."""
    raw = table(spark, base, "broker_messages")
    _cand, selected = replay_selection(envelopes(spark, base), ["orders.>"], start_time=start_time, max_messages=max_messages)
    keys = selected.select(F.col("stream").alias("_stream"), F.col("stream_sequence").alias("_sequence"))  # at most max_messages
    same = F.col("stream").eqNullSafe(F.col("_stream")) & (F.col("stream_sequence") == F.col("_sequence"))
    events, _dl, job = run_ingest(spark, base, raw.join(F.broadcast(keys), same, "left_semi"), "backfill")
    done = job.last_rows.filter(F.col("stage").isNull()).select(F.col("stream").alias("stream_name"), "stream_sequence").distinct()
    return events.join(done, ["stream_name", "stream_sequence"], "left_semi").select(*COMPARED)


def rebuild_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Replayable dead letters rebuilt into raw messages, one per stream position (latest letter)."""
    dl = dead_letters.dropDuplicates().filter(
        F.col("payload_base64").isNotNull() & F.col("stream").isNotNull() & F.col("stream_sequence").isNotNull()
    )
    order = F.struct("dead_lettered_at", "consumer_sequence", "payload_base64")
    latest = dl.groupBy("stream", "stream_sequence").agg(F.max_by(F.struct(*[c for c in dl.columns if c not in ("stream", "stream_sequence")]), order).alias("d"))
    d = F.col("d")
    return latest.select(
        (F.unix_micros(d["dead_lettered_at"])).alias("arrival"),
        d["subject"].alias("subject"),
        F.unbase64(d["payload_base64"]).alias("data"),
        d["headers"].alias("headers"),
        "stream",
        d["consumer"].alias("consumer"),
        "stream_sequence",
        d["consumer_sequence"].alias("consumer_sequence"),
        F.lit(None).cast("long").alias("num_delivered"),
        d["pending"].alias("pending"),
        d["timestamp"].alias("timestamp"),
        F.lit(None).cast("string").alias("reply"),
        F.lit(None).cast("string").alias("domain"),
        d["dead_lettered_at"].alias("received_at"),
        d["message_id"].alias("_dl_message_id"),
        d["headers"].isNotNull().alias("headers_restored"),
    )


def dead_letter_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replayable dead letters rebuilt into messages and sent through ingest again."""
    rebuilt = rebuild_dead_letters(table(spark, base, "dead_letters")).checkpoint()
    # a letter without headers still knows its message id, which ingest reads from a header
    kind = "array<struct<key:string,value:string>>"
    known_id = F.when(F.col("_dl_message_id").isNotNull(), F.array(F.struct(F.lit(MESSAGE_ID_HEADERS[0]).alias("key"), F.col("_dl_message_id").alias("value"))))
    headers = F.coalesce("headers", known_id, F.array().cast(kind))
    run_ingest(spark, base, rebuilt.withColumn("headers", headers).select(*BROKER_MESSAGES.fieldNames()), "dead-letter-replay")
    return rebuilt.select(
        "stream", "stream_sequence", "subject", F.col("_dl_message_id").alias("message_id"),
        F.sha2("data", 256).alias("payload_sha256"), "headers_restored",
    )


def trim_body_whitespace(env: DataFrame) -> DataFrame:
    """Example user payload stage: strip leading and trailing ASCII white space from UTF-8 bodies."""
    text = F.col("data").cast("string")
    trimmed = F.encode(F.regexp_replace(text, "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", ""), "UTF-8")
    return env.withColumn("data", F.when(F.is_valid_utf8(F.col("data")), trimmed).otherwise(F.col("data")))


def custom_stage_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest with a user payload stage (body white space trimmed before the gates)."""
    from dataclasses import replace

    cfg = replace(settings.INGEST, before_gates=(trim_body_whitespace,))
    events, _dl, _job = run_ingest(spark, base, table(spark, base, "broker_messages"), "custom-ingest", cfg=cfg)
    return events.select(*COMPARED)


def ingest_into(spark: SparkSession, base: str, destination: Destination, root: str, cfg: IngestConfig = settings.INGEST, batch_id: int = 0,
                raw: DataFrame | None = None) -> IngestJob:
    """Ingest the message log (or ``raw``) into any destination, with dead letters below ``root``."""
    job = IngestJob(spark, destination, AppendTable(spark, f"{root}/dead_letters"), table(spark, base, "keyring"), cfg)
    job.run_batch(table(spark, base, "broker_messages") if raw is None else raw, batch_id)
    return job


def encrypted_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Full ingest into a restricted event table: bodies of sensitive subjects are only stored encrypted, dead letters too.

    Returns what became of each message: ``stored``, ``replaced`` by a later delivery of its position, or ``dead_letter``.
    """
    root = root or scratch_path(spark, "encrypted-ingest")
    cfg = settings.ENCRYPTED_INGEST
    job = ingest_into(spark, base, EventDestination(EventTable(spark, f"{root}/events"), cfg), root, cfg)
    rows = job.last_rows
    last = rows.filter(F.col("stage").isNull()).groupBy("stream", "stream_sequence").agg(F.max("arrival").alias("arrival")).select("arrival", F.lit(True).alias("_last"))
    outcome = F.when(F.col("stage").isNotNull(), F.lit("dead_letter")).when(F.col("_last"), F.lit("stored")).otherwise(F.lit("replaced"))
    return rows.join(last, "arrival", "left").select(
        "arrival", outcome.alias("outcome"), "reason", "encrypted", F.col("original_sha256").alias("payload_sha256")
    )


def routed_event_tables(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The log ingested into several event tables at once, each chosen by subject and keyed in its own way."""
    root = root or scratch_path(spark, "routed-tables")
    tables = RoutedTables(spark, f"{root}/tables", settings.TABLE_ROUTES, settings.DEFAULT_TABLE_ROUTE, settings.INGEST)
    ingest_into(spark, base, tables, root, batch_id=tables.next_batch())
    return tables.read().select("target_table", "arrival", "subject", "stream_name", "stream_sequence", "message_id", "deliveries")


def order_state_table(spark: SparkSession, base: str, root: str | None = None, destination: Destination | None = None) -> DataFrame:
    """The newest accepted message of every order, kept by a destination that a user supplies in the event table's place."""
    root = root or scratch_path(spark, "order-state")
    state = destination or NewestPerKey(spark, f"{root}/state", "orders.>", "order_id")
    ingest_into(spark, base, state, root, batch_id=state.next_batch())
    return state.read()
