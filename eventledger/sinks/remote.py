"""Remote destinations: idempotent HTTP requests, bounded record batches, and typed property objects.

Projections are Column expressions; senders run on executors through an injected client factory, one
client per task, and return an outcome row per request or chunk.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.sinks.documents import envelope_document

SUCCESS = (200, 201, 202, 204)
RETRY = (408, 425, 429, 500, 502, 503, 504)
OUTCOMES = T.StructType([
    T.StructField("arrival", T.LongType()), T.StructField("idempotency_key", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()), T.StructField("outcome", T.StringType()),
])


def to_requests(df: DataFrame, max_body_bytes: int = 1024 * 1024, label_separator: str = ",") -> DataFrame:
    """Adds ``body`` (envelope JSON, labels joined with ``,``), ``body_bytes`` and ``sink_reason``."""
    body = envelope_document(label_separator)
    return (
        df.withColumn("body", body)
        .withColumn("body_bytes", F.octet_length("body").cast("long"))
        .withColumn("sink_reason", F.when(F.col("body_bytes") > max_body_bytes, F.lit("request_too_large")))
    )


def classify_status(status: int | None) -> str:
    if status in SUCCESS:
        return "success"
    if status is None or status in RETRY:
        return "retry"
    return "permanent"


def write_http(requests: DataFrame, client_factory: Callable[[], object], max_attempts: int = 5, backoff_s: float = 1.0) -> DataFrame:
    """Send each request (``client.send(body, headers) -> status``), retrying retryable statuses.

    The requests of a batch that are to be retried wait together, twice as long each time, so a short outage is
    waited out once and not for every request.  Returns ``arrival, idempotency_key, status, attempts, outcome`` where
    outcome is ``success``, ``retry_exhausted`` (due again) or ``permanent`` (a dead-letter candidate).
    """
    reqs = requests.select("arrival", "idempotency_key", "body")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            rows = list(pdf.itertuples(index=False))
            out, waiting = {}, range(len(rows))
            for attempt in range(1, max_attempts + 1):
                for i in waiting:
                    row = rows[i]
                    headers = {"Content-Type": "application/json"}
                    if row.idempotency_key is not None:
                        headers["Idempotency-Key"] = row.idempotency_key
                    try:
                        status = client.send(row.body.encode("utf-8"), headers)
                    except OSError:
                        status = None
                    cls = classify_status(status)
                    out[i] = (int(row.arrival), row.idempotency_key, status, attempt, "retry_exhausted" if cls == "retry" else cls)
                waiting = [i for i in waiting if out[i][-1] == "retry_exhausted"]
                if not waiting:
                    break
                if attempt < max_attempts:
                    time.sleep(backoff_s * 2 ** (attempt - 1))
            yield pd.DataFrame([out[i] for i in range(len(rows))], columns=["arrival", "idempotency_key", "status", "attempts", "outcome"])

    return reqs.mapInPandas(send, OUTCOMES).checkpoint()


def chunk_records(records: DataFrame, max_records: int = 100, max_bytes: int = 4 * 1024 * 1024, rows_per_group: int = 5_000) -> DataFrame:
    """Adds ``chunk_id``: records grouped for sending, at most ``max_records`` and ``max_bytes`` each.

    Records (one per key) are spread over hash groups of about ``rows_per_group`` rows.  Only their keys and sizes
    are packed, greedily in key order; the bodies are joined back.  Chunk ids are ``group * 1e9 + n``.
    """
    groups = max(1, -(-records.count() // rows_per_group))
    sizes = records.select("record_key", "record_bytes", F.pmod(F.xxhash64("record_key"), F.lit(groups)).alias("_group"))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("record_key")
        base = int(pdf["_group"].iloc[0]) * 1_000_000_000
        ids, n, count, size = [], 0, 0, 0
        for b in pdf["record_bytes"]:
            if count and (count + 1 > max_records or size + b > max_bytes):
                n, count, size = n + 1, 0, 0
            ids.append(base + n)
            count += 1
            size += int(b)
        return pd.DataFrame({"record_key": pdf["record_key"], "chunk_id": ids})

    return records.join(sizes.groupBy("_group").applyInPandas(pack, "record_key string, chunk_id long"), "record_key")


def write_batches(chunks: DataFrame, client_factory: Callable[[], object]) -> DataFrame:
    """Send each chunk (``client.send_batch(records) -> (accepted, duplicate)``); a chunk succeeds when
    accepted plus duplicate equals the records sent.  Returns ``chunk_id, sent, accepted, duplicate, ok``."""

    def send(pdf: pd.DataFrame) -> pd.DataFrame:
        client = client_factory()
        records = list(zip(pdf["record_key"], pdf["record"]))
        accepted, duplicate = client.send_batch(records)
        return pd.DataFrame([(int(pdf["chunk_id"].iloc[0]), len(records), accepted, duplicate, accepted + duplicate == len(records))],
                            columns=["chunk_id", "sent", "accepted", "duplicate", "ok"])

    return chunks.groupBy("chunk_id").applyInPandas(send, "chunk_id long, sent long, accepted long, duplicate long, ok boolean").checkpoint()


def to_record_batches(df: DataFrame, max_record_bytes: int = 262_144) -> DataFrame:
    """One record per idempotency key (first arrival): ``record_key``, ``record`` JSON, ``record_bytes``, ``sink_reason``."""
    firsts = df.filter(F.col("idempotency_key").isNotNull()).withColumn("record", envelope_document()).groupBy("idempotency_key").agg(
        F.min("arrival").alias("arrival"), F.min_by("record", "arrival").alias("record")
    )
    return (
        firsts.withColumnRenamed("idempotency_key", "record_key")
        .withColumn("record_bytes", F.octet_length("record").cast("long"))
        .withColumn("sink_reason", F.when(F.col("record_bytes") > max_record_bytes, F.lit("record_too_large")))
    )


TITLE_CHARS = 240


def to_property_objects(df: DataFrame, object_type: str = "message-event", batch_size: int = 25) -> DataFrame:
    """A typed property object per message: non-null properties, markings and a bounded title.

    The title is ``subject @ stream:sequence``; over 240 characters it is cut and ends with a 16-digit
    digest of the full title.  ``send_batch`` numbers groups of ``batch_size`` objects by arrival.
    """
    props = F.array_compact(F.array(*[
        F.when(c.isNotNull(), F.struct(F.lit(name).alias("name"), F.lit(typ).alias("type"), c.cast("string").alias("value")))
        for name, typ, c in (
            ("subject", "string", F.col("subject")),
            ("stream", "string", F.col("stream")),
            ("stream_sequence", "long", F.col("stream_sequence")),
            ("message_id", "string", F.col("message_id")),
            ("priority", "string", F.col("priority")),
            ("classification", "string", F.col("classification")),
            ("received_at", "timestamp", F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
            ("payload", "json", F.col("value_json")),
        )
    ]))
    title = F.concat_ws(" @ ", F.col("subject"), F.concat_ws(":", F.col("stream"), F.col("stream_sequence").cast("string")))
    digest = F.substring(F.sha2(F.encode(title, "UTF-8"), 256), 1, 16)
    bounded = F.when(F.length(title) > TITLE_CHARS, F.concat(F.substring(title, 1, TITLE_CHARS - 17), F.lit("-"), digest)).otherwise(title)
    markings = F.array_compact(F.concat(F.array(F.col("classification")), F.coalesce(F.col("labels"), F.array().cast("array<string>"))))
    return df.select(
        "arrival",
        F.col("idempotency_key").alias("object_key"),
        F.lit(object_type).alias("object_type"),
        bounded.alias("title"),
        props.alias("properties"),
        markings.alias("markings"),
        F.floor(F.col("arrival") / F.lit(batch_size)).cast("long").alias("send_batch"),
    )
