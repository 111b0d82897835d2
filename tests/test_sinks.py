"""Writers: documents put once, sidecar repair, HTTP retries, chunk limits, spool round trip, fan-out."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from eventledger.sinks.remote import chunk_records, write_batches, write_http


def fresh(name):
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")


class FlakyEndpoint:
    """In-process stand-in for an HTTP endpoint: status by body marker, made up for the test."""

    calls = {}

    def send(self, body, headers):
        assert headers["Idempotency-Key"]
        if b"retry" in body:
            n = self.calls.get(headers["Idempotency-Key"], 0) + 1
            self.calls[headers["Idempotency-Key"]] = n
            return 503 if n < 2 else 201
        if b"bad" in body:
            return 400
        return 200


def test_http_statuses_and_retries(spark):
    reqs = spark.createDataFrame([(1, "k1", '{"x":"ok"}'), (2, "k2", '{"x":"retry"}'), (3, "k3", '{"x":"bad"}')],
                                 "arrival bigint, idempotency_key string, body string").coalesce(1)
    out = {r["arrival"]: (r["outcome"], r["attempts"]) for r in write_http(reqs, FlakyEndpoint).collect()}
    assert out[1] == ("success", 1) and out[3] == ("permanent", 1)
    assert out[2][0] == "success" and out[2][1] >= 2


class CountingBatchService:
    """Made-up batch ingestion service that accepts every record."""

    def send_batch(self, records):
        keys = [k for k, _ in records]
        assert len(keys) == len(set(keys))
        return len(records), 0


def test_chunks_respect_limits_and_cover_every_record(spark):
    rows = [(f"k{i:04d}", i, "x" * (i % 50), (i % 50) * 1000 + 10) for i in range(1000)]
    recs = spark.createDataFrame(rows, "record_key string, arrival bigint, record string, record_bytes bigint")
    chunked = chunk_records(recs, max_records=100, max_bytes=200_000, rows_per_group=300).cache()
    assert chunked.count() == 1000 and chunked.select("record_key").distinct().count() == 1000
    stats = chunked.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("n"), F.sum("record_bytes").alias("b")).collect()
    assert all(s["n"] <= 100 and s["b"] <= 200_000 for s in stats)
    sent = write_batches(chunked, CountingBatchService).collect()
    assert all(r["ok"] for r in sent) and sum(r["sent"] for r in sent) == 1000


def test_spool_round_trip(spark, small):
    from eventledger.operators.pipeline import prepare
    from eventledger.plans import settings
    from eventledger.sinks.spool import drain_positions, new_spool_records, open_spool, rebuild_messages
    from eventledger.sources.tables import SPOOL_RECORDS, read_table

    keyring = read_table(spark, small, "keyring")
    prepared = prepare(read_table(spark, small, "broker_messages"), keyring, settings.INGEST)
    empty = spark.createDataFrame([], SPOOL_RECORDS)
    new = new_spool_records(prepared, empty, keyring, "enc-2026-b", F.current_timestamp()).cache()
    assert new.filter(~F.col("encrypted")).count() == 0
    again = new_spool_records(prepared, new.drop("arrival"), keyring, "enc-2026-b", F.current_timestamp())
    assert again.count() == 0  # keys already spooled are skipped
    opened = drain_positions(open_spool(new.drop("arrival"), keyring))
    assert {r["status"] for r in opened.collect()} == {"replayable"}
    rebuilt = rebuild_messages(opened)
    original = prepared.filter(F.col("idempotency_key").isNotNull()).select("subject", F.sha2("data", 256).alias("h"))
    back = rebuilt.select("subject", F.sha2("data", 256).alias("h"))
    assert back.exceptAll(original).count() == 0
