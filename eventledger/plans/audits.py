"""Audit and planning jobs: stored sizes, gaps to backfill, fan-out outcomes, per-destination rejects and handling rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.context import with_context, with_security_labels
from eventledger.operators.gates import dead_letter_records
from eventledger.operators.handling import HandlingPolicy, judge_handling
from eventledger.operators.keys import with_idempotency_key
from eventledger.operators.ordering import global_position
from eventledger.operators.routing import routes_from_table, select_routes
from eventledger.plans import settings
from eventledger.plans.common import envelopes, table, with_metadata, with_presence
from eventledger.plans.exports import accepted
from eventledger.session import scratch_path
from eventledger.sinks.documents import to_key_values, to_objects
from eventledger.sinks.table import AppendTable

CONTEXT_LIMIT, SNAPSHOT_LIMIT, RECORD_LIMIT = 100, 1_536, 16_384

STORED_SIZE_AUDIT_SQL = """
with sizes as (
    select subject,
           case when mission_metadata_json = 'null' then 0 else strlen(mission_metadata_json) end as context_bytes,
           strlen(metadata_json) as snapshot_bytes,
           strlen(payload_json) + strlen(metadata_json) as record_bytes
    from (select distinct * from stored_events)
)
select subject, count(*) as events,
       count(*) filter (context_bytes > 100) as over_context,
       count(*) filter (snapshot_bytes > 1536) as over_snapshot,
       count(*) filter (record_bytes > 16384) as over_record,
       count(*) filter (context_bytes > 100 or snapshot_bytes > 1536 or record_bytes > 16384) as rejected,
       max(context_bytes) as max_context_bytes, max(snapshot_bytes) as max_snapshot_bytes, max(record_bytes) as max_record_bytes
from sizes group by subject
"""


def stored_size_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored events per subject that would break the size limits on context, snapshot and whole record."""
    context = F.when(F.col("mission_metadata_json") == "null", 0).otherwise(F.octet_length("mission_metadata_json")).cast("long")
    snapshot = F.octet_length("metadata_json").cast("long")
    sizes = table(spark, base, "stored_events").distinct().select(
        "subject", context.alias("context"), snapshot.alias("snapshot"), (F.octet_length("payload_json") + snapshot).alias("record")
    )
    over = {"context": F.col("context") > CONTEXT_LIMIT, "snapshot": F.col("snapshot") > SNAPSHOT_LIMIT, "record": F.col("record") > RECORD_LIMIT}
    return sizes.groupBy("subject").agg(
        F.count("*").alias("events"),
        *[F.count_if(broken).alias(f"over_{name}") for name, broken in over.items()],
        F.count_if(over["context"] | over["snapshot"] | over["record"]).alias("rejected"),
        *[F.max(name).alias(f"max_{name}_bytes") for name in over],
    )


def backfill_plan(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken runs of log positions that reached neither the event table, the dead letters nor the spool."""
    key = ["stream", "stream_sequence"]
    log = table(spark, base, "broker_messages").where("stream is not null and stream_sequence >= 0")
    positions = log.groupBy(*key).agg(
        F.count("*").alias("deliveries"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")
    )
    stored = table(spark, base, "stored_events").select(F.col("stream_name").alias("stream"), "stream_sequence")
    known = stored.union(table(spark, base, "dead_letters").select(*key)).distinct().withColumn("_known", F.lit(True))
    spooled = table(spark, base, "spool_records").select(F.col("idempotency_key_sha256").alias("_sha")).distinct().withColumn("_spooled", F.lit(True))
    name = F.concat(F.lit("stream-sequence:"), "stream", F.lit(":"), F.col("stream_sequence").cast("string"))
    judged = positions.join(known, key, "left").withColumn("_sha", F.sha2(F.encode(name, "UTF-8"), 256)).join(spooled, "_sha", "left")
    order = [F.col("stream"), F.col("stream_sequence")]
    every = global_position(judged.withColumn("open", F.col("_known").isNull() & F.col("_spooled").isNull()), order).withColumnRenamed("position", "_place")
    # the number of settled positions before an open one is the same all along a run
    runs = global_position(every.where("open"), order).withColumn("_run", F.col("_place") - F.col("position"))
    return runs.groupBy("stream", "_run").agg(
        F.min("stream_sequence").alias("first_sequence"), F.max("stream_sequence").alias("last_sequence"), F.count("*").alias("positions"),
        F.sum("deliveries").alias("deliveries"), F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"),
    ).drop("_run")


def fan_out_outcomes(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """How each target of a fanned-out batch ended; batches that a required target failed are stored as due for retry.

    A batch has one row per configured destination, so its targets fit into one array.
    """

    def longest(name: str) -> Column:
        return F.coalesce(F.array_max(F.transform("policies", lambda p: p[name])), F.lit(0)).cast("long")

    target = F.struct(
        "position", "run_id", F.coalesce(F.exists("policies", lambda p: p["required"]), F.lit(False)).alias("required"), longest("minimum_wait_ms").alias("wait"),
        longest("timeout_ms").alias("timeout"), F.col("finished_after_ms").alias("finished"), F.col("error_type").isNotNull().alias("failed"), "sink",
    )
    batches = table(spark, base, "target_runs").groupBy("batch_id").agg(F.array_sort(F.collect_list(target)).alias("targets"))
    broken = F.get(F.filter("targets", lambda t: t["required"] & t["failed"]), 0)["run_id"]
    start = F.greatest(F.lit(0).cast("long"), F.array_max(F.transform(F.filter("targets", lambda t: t["required"]), lambda t: t["finished"])))

    def wait_for(state: Column, t: Column) -> Column:
        clock = state["clock"]
        limit = clock + F.least(t["wait"], F.greatest(F.lit(0).cast("long"), t["timeout"] - clock))
        in_time = t["finished"] <= limit
        status = F.when(~in_time, "timed_out").when(t["failed"], "failed").otherwise("committed")
        return F.struct(F.when(in_time, F.greatest(clock, t["finished"])).otherwise(limit).alias("clock"), F.map_concat(state["ended"], F.create_map(t["run_id"], status)).alias("ended"))

    waited = F.aggregate(
        F.filter("targets", lambda t: ~t["required"]), F.struct(start.alias("clock"), F.create_map().cast("map<bigint,string>").alias("ended")), wait_for
    )
    judged = batches.withColumns({"broken": broken, "waited": waited}).checkpoint()
    AppendTable(spark, f"{root or scratch_path(spark, 'fan-out-outcomes')}/due").append_new(judged.where("broken is not null").select("batch_id"), ["batch_id"])
    each = judged.select("batch_id", "broken", "waited", F.explode("targets").alias("t"))
    status = (
        F.when(F.col("broken") == F.col("t.run_id"), "failed")
        .when(F.col("broken").isNull() & F.col("t.required"), "committed")
        .when(F.col("broken").isNull(), F.try_element_at("waited.ended", F.col("t.run_id")))
    )
    return each.select(
        "t.run_id", "batch_id", "t.sink", "t.required", status.alias("status"), F.when(F.col("broken").isNull(), F.col("waited.clock")).alias("released_after_ms")
    )


def by_destination(spark: SparkSession, base: str) -> DataFrame:
    """A row per accepted message and routed destination, with ``reason`` where the destination can't take the message."""
    routed = select_routes(accepted(spark, base), routes_from_table(table(spark, base, "route_rules")))
    keyed = to_key_values(to_objects(routed).drop("sink_reason")).drop("sink_reason")
    each = keyed.withColumn("_target", F.explode("targets")).withColumns({"sink": F.col("_target.sink"), "required": F.col("_target.required")})
    positioned, with_key = F.col("sink").isin("event_table", "archive_files", "object_store"), F.col("sink").isin("kv_cache", "partner_http", "spool")
    reason = (
        F.when(positioned & (F.col("stream").isNull() | F.col("stream_sequence").isNull()), "stream_metadata_missing")
        .when(with_key & F.col("idempotency_key").isNull(), "idempotency_key_unavailable")
        .when((F.col("sink") == "object_store") & (F.greatest(F.octet_length("object_key"), F.octet_length("sidecar_key")) > 1_024), "key_too_long")
        .when((F.col("sink") == "kv_cache") & (F.octet_length("kv_key") > 512), "key_too_long")
    )
    return each.withColumns({"stage": F.concat(F.lit("sink:"), "sink"), "reason": reason})


def destination_dead_letters(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Accepted messages that one of their routed destinations can't take, dead-lettered with the reason per destination."""
    refused = by_destination(spark, base).where(F.col("reason").isNotNull()).checkpoint()
    AppendTable(spark, f"{root or scratch_path(spark, 'destination-rejects')}/dead_letters").append_new(dead_letter_records(refused), ["arrival", "stage"])
    return refused.select("arrival", "sink", "required", "reason", "idempotency_key")


def handling_policy_gate(spark: SparkSession, base: str, root: str | None = None, policy: HandlingPolicy = settings.HANDLING_POLICY) -> DataFrame:
    """Context and security labels of every message from header, subject rule or default, judged by the allow-lists."""
    rows = with_security_labels(with_context(with_idempotency_key(with_presence(with_metadata(envelopes(spark, base))))))
    judged = judge_handling(rows, policy).withColumns({"reason": F.col("handling_reason"), "stage": F.lit("handling")}).checkpoint()
    rejected = judged.where(F.col("reason").isNotNull())
    AppendTable(spark, f"{root or scratch_path(spark, 'handling-policy')}/dead_letters").append_new(dead_letter_records(rejected), ["arrival"])
    labels = [F.col(f"handling.{n}").alias(n) for n in ("classification", "releasability", "handling_caveats")]
    return judged.select("arrival", F.col("reason").isNull().alias("accepted"), "reason", F.col("handling_context").alias("context"), *labels)
