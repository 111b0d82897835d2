"""Streaming jobs: log reads, the streaming ingest, de-duplication and windowed reports.

Each job streams its table in bounded micro-batches, keeps progress under the session's checkpoint
location, runs until the source is drained, and returns the table it maintained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.operators.freshness import with_freshness
from eventledger.operators.keys import with_idempotency_key
from eventledger.operators.envelope import normalize_messages, with_payload_presence
from eventledger.plans import settings
from eventledger.plans.common import gated, stored_at, table
from eventledger.session import scratch_path
from eventledger.sinks.event_table import EventTable
from eventledger.sinks.table import AppendTable, KeyedTable
from eventledger.sources.message_log import read_messages
from eventledger.sources.ordered import read_log_stream
from eventledger.sources.tables import BROKER_MESSAGES, METRIC_SAMPLES, table_path
from eventledger.streaming.dedup import deduplicate_stream
from eventledger.streaming.ingest import IngestJob
from eventledger.streaming.run import drain
from eventledger.streaming.windows import SUM, WindowedSummary, window_start

ROWS_PER_CORE = 50_000  # messages that a micro-batch holds for each core of the cluster
ROWS_PER_BATCH = 1_000_000  # at least: a job that starts before its executors have joined sees few cores or none
ROWS_PER_TASK = 25_000


def _log_stream(spark: SparkSession, base: str, root: str, rows_per_batch: int | None = None) -> DataFrame:
    rows = rows_per_batch or max(ROWS_PER_BATCH, spark.sparkContext.defaultParallelism * ROWS_PER_CORE)
    tasks = -(-rows // ROWS_PER_TASK)
    return read_log_stream(spark, table_path(base, "broker_messages"), BROKER_MESSAGES, "arrival", rows, tasks, f"{root}/progress")


def message_log_read(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The message log read with its declared schema; rows missing required fields are stored in a quarantine table."""
    good, broken = read_messages(spark, table_path(base, "broker_messages"))
    quarantine = AppendTable(spark, f"{root or scratch_path(spark, 'log-read')}/quarantine")
    # any field of a broken row may be null, so whole rows are compared
    quarantine.append_next(broken.exceptAll(quarantine.read(broken.schema).select(*broken.columns)))
    return good.select(
        "arrival", "subject", "data", "headers", "stream", "stream_sequence", "consumer_sequence", "num_delivered", "received_at"
    )


def broker_stream_read(spark: SparkSession, base: str) -> DataFrame:
    """The sequence-addressed log streamed in bounded sequence ranges, resumable from its checkpoint."""
    root = scratch_path(spark, "broker-read")
    out = AppendTable(spark, f"{root}/out")
    drain(_log_stream(spark, base, root), lambda df, bid: out.append_batch(int(bid), df), f"{root}/checkpoint")
    return out.read(BROKER_MESSAGES).drop("batch_id")


def ingest_event_stream(spark: SparkSession, base: str) -> DataFrame:
    """The ingest run as a checkpointed stream; the final table equals the batch ingest."""
    root = scratch_path(spark, "ingest-stream")
    tbl = EventTable(spark, f"{root}/events", table(spark, base, "stored_events"))
    job = IngestJob(spark, tbl, AppendTable(spark, f"{root}/dead_letters"), table(spark, base, "keyring"), settings.INGEST)
    drain(_log_stream(spark, base, root), job.for_each_batch(), f"{root}/checkpoint")
    return tbl.read().select(
        "stream_name", "stream_sequence", "subject", "message_id", "priority", "classification", "labels", "received_at_epoch_ns"
    )


def live_ingest_counts(spark: SparkSession, base: str, root: str | None = None, rows_per_batch: int | None = None) -> DataFrame:
    """Fetched, accepted, dead-lettered and rejected messages of a running ingest, counted while it computes each batch.

    The totals can be read from ``counts`` at any time while the stream runs.
    """
    root = root or scratch_path(spark, "live-counts")
    counts = AppendTable(spark, f"{root}/counts")
    dead_letters, keyring = AppendTable(spark, f"{root}/dead_letters"), table(spark, base, "keyring")
    job = IngestJob(spark, EventTable(spark, f"{root}/events"), dead_letters, keyring, settings.INGEST, counts)
    drain(_log_stream(spark, base, root, rows_per_batch), job.for_each_batch(), f"{root}/checkpoint")
    return counts.read(T.StructType().add("metric", "string").add("value", "long")).groupBy("metric").agg(F.sum("value").alias("value"))


def stream_deduplication(spark: SparkSession, base: str, horizon_seconds: int = 600) -> DataFrame:
    """Redeliveries dropped before the sink within a ten-minute horizon on receive time."""
    root = scratch_path(spark, "dedup")
    keyed = with_idempotency_key(with_payload_presence(normalize_messages(_log_stream(spark, base, root))))
    kept = deduplicate_stream(keyed, horizon_seconds)
    out = AppendTable(spark, f"{root}/out")
    drain(kept, lambda df, bid: out.append_batch(int(bid), df), f"{root}/checkpoint")
    return out.read(T.StructType([
        T.StructField("arrival", T.LongType()), T.StructField("idempotency_key", T.StringType()), T.StructField("received_at", T.TimestampType())
    ])).select("arrival", "idempotency_key", "received_at")


def streaming_freshness_windows(spark: SparkSession, base: str) -> DataFrame:
    """Rows, stale, missing and future creation times per stream in five-minute receive windows."""
    root = scratch_path(spark, "freshness-windows")
    stale = settings.STALE_AFTER_S * 1_000_000
    tol = settings.SKEW_TOLERANCE_S * 1_000_000
    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("stream", T.StringType()),
        T.StructField("rows", T.LongType()), T.StructField("stale_at_receive", T.LongType()),
        T.StructField("missing", T.LongType()), T.StructField("future", T.LongType()),
    ])
    summary = KeyedTable(spark, f"{root}/summary", schema, ["window_start", "stream"], buckets=16)

    def partials(batch: DataFrame) -> DataFrame:
        f = with_freshness(normalize_messages(batch), stored_at())
        return f.groupBy(window_start(F.col("received_at"), "5 minutes").alias("window_start"), "stream").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("age_at_receive_us") >= stale).alias("stale_at_receive"),
            F.count_if(F.col("created_at").isNull()).alias("missing"),
            F.count_if(F.col("clock_skew_us") > tol).alias("future"),
        )

    w = WindowedSummary(summary, partials, {c: SUM for c in ("rows", "stale_at_receive", "missing", "future")})
    drain(_log_stream(spark, base, root), w.run_batch, f"{root}/checkpoint")
    return summary.read()


def stream_gate_rates_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Fetched, accepted and dead-lettered messages per hour of receive time, continuously."""
    root = scratch_path(spark, "gate-rates")
    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("fetched", T.LongType()),
        T.StructField("accepted", T.LongType()), T.StructField("dead_lettered", T.LongType()),
    ])
    summary = KeyedTable(spark, f"{root}/summary", schema, ["window_start"], buckets=16)

    def partials(batch: DataFrame) -> DataFrame:
        g = gated(spark, base, env=normalize_messages(batch))
        return g.groupBy(window_start(F.col("received_at"), "1 hour").alias("window_start")).agg(
            F.count(F.lit(1)).alias("fetched"),
            F.count_if(F.col("stage").isNull()).alias("accepted"),
            F.count_if(F.col("stage").isNotNull()).alias("dead_lettered"),
        )

    w = WindowedSummary(summary, partials, {c: SUM for c in ("fetched", "accepted", "dead_lettered")})
    drain(_log_stream(spark, base, root), w.run_batch, f"{root}/checkpoint")
    return summary.read().withColumn("dead_letter_ratio", F.col("dead_lettered") / F.col("fetched"))


def metric_summary_hourly_stream(spark: SparkSession, base: str) -> DataFrame:
    """Worker metric rows combined into hourly summaries, continuously."""
    root = scratch_path(spark, "metric-hourly")
    # copies of a sample share its recording time, so a batch looks for its ids only among those of its own hours
    seen, ids = AppendTable(spark, f"{root}/seen"), T.StructType().add("hour", "long").add("sample_id", "long")
    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("name", T.StringType()), T.StructField("kind", T.StringType()),
        T.StructField("sum", T.DoubleType()), T.StructField("count", T.LongType()), T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("last_key", T.StructType([T.StructField("recorded_at", T.TimestampType()), T.StructField("sample_id", T.LongType())])),
        T.StructField("last_value", T.DoubleType()),
    ])
    summary = KeyedTable(spark, f"{root}/summary", schema, ["window_start", "name", "kind"], buckets=16)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        rows = batch.dropDuplicates(["sample_id"]).withColumn("hour", F.floor(F.unix_seconds("recorded_at") / 3600).cast("long")).checkpoint()
        first, last = rows.agg(F.min("hour"), F.max("hour")).first()
        before = seen.read(ids, only=[b for b in seen.batches() if b < batch_id]).where(F.col("hour").between(first, last))
        new = rows.join(before, ["hour", "sample_id"], "left_anti").drop("hour")
        seen.append_batch(batch_id, rows.select("hour", "sample_id"))
        valid = new.filter(F.col("value").isNotNull() & ~F.isnan("value"))
        key = F.struct("recorded_at", "sample_id")
        parts = valid.groupBy(window_start(F.col("recorded_at"), "1 hour").alias("window_start"), "name", "kind").agg(
            F.sum("value").alias("sum"), F.count(F.lit(1)).alias("count"), F.min("value").alias("min"), F.max("value").alias("max"),
            F.max(key).alias("last_key"), F.max_by("value", key).alias("last_value"),
        )
        summary.merge_batch(batch_id, parts, lambda cur, inc: cur.unionByName(inc.select(*cur.columns)).groupBy("window_start", "name", "kind").agg(
            F.sum("sum").alias("sum"), F.sum("count").alias("count"), F.min("min").alias("min"), F.max("max").alias("max"),
            F.max("last_key").alias("last_key"), F.max_by("last_value", "last_key").alias("last_value"),
        ))

    stream = _file_stream(spark, table_path(base, "metric_samples"), METRIC_SAMPLES)
    drain(stream, run_batch, f"{root}/checkpoint")
    s = summary.read()
    counters = s.filter(F.col("kind") == "counter").select("window_start", F.col("name").alias("metric"), "kind", F.col("sum").alias("value"))
    gauges = s.filter(F.col("kind") == "gauge").select("window_start", F.col("name").alias("metric"), "kind", F.col("last_value").alias("value"))
    stats = F.array(*[
        F.struct(F.lit(n).alias("stat"), F.col(c).cast("double").alias("value"))
        for n, c in (("count", "count"), ("sum", "sum"), ("min", "min"), ("max", "max"), ("last", "last_value"))
    ])
    obs = s.filter(F.col("kind") == "observation").select("window_start", "name", "kind", F.explode(stats).alias("s")).select(
        "window_start", F.concat("name", F.lit("."), F.col("s.stat")).alias("metric"), "kind", F.col("s.value").alias("value")
    )
    return counters.unionByName(gauges).unionByName(obs)


def _file_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The files of a table as a stream; a table may be a folder or a single file of its parent folder."""
    folder, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max(1, spark.sparkContext.defaultParallelism))
    single = any(f.rstrip("/").endswith(f"/{name}") for f in spark.read.schema(schema).parquet(path).inputFiles())
    return reader.option("pathGlobFilter", name).parquet(folder) if single else reader.parquet(path)
