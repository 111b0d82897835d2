"""Keyed table, batch and streaming ingest, restarts, de-duplication and windowed summaries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.plans import settings
from eventledger.sinks.event_table import EventTable
from eventledger.sinks.table import AppendTable, KeyedTable
from eventledger.sources.ordered import read_log_stream
from eventledger.sources.tables import BROKER_MESSAGES, read_table, table_path
from eventledger.streaming.dedup import deduplicate_stream
from eventledger.streaming.ingest import IngestJob
from eventledger.streaming.run import drain
from eventledger.operators.envelope import normalize_messages, with_payload_presence
from eventledger.operators.keys import with_idempotency_key

COMPARED = ["stream_name", "stream_sequence", "subject", "message_id", "priority", "classification", "labels", "received_at_epoch_ns"]


def fresh(name):
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")


def test_keyed_table_batches_are_idempotent(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    tbl = KeyedTable(spark, fresh("kt"), schema, ["k"], buckets=4)
    def add(cur, inc):
        return cur.unionByName(inc).groupBy("k").agg(F.sum("v").alias("v"))

    b0 = spark.createDataFrame([(i, 1) for i in range(10)], schema)
    assert tbl.merge_batch(0, b0, add)
    assert not tbl.merge_batch(0, b0, add)  # replay of an applied batch changes nothing
    tbl.merge_batch(1, spark.createDataFrame([(1, 5)], schema), add)
    got = {r["k"]: r["v"] for r in tbl.read().collect()}
    assert got[1] == 6 and sum(got.values()) == 15 and len(got) == 10


def _job(spark, small, root):
    tbl = EventTable(spark, f"{root}/events", read_table(spark, small, "stored_events"))
    dl = AppendTable(spark, f"{root}/dl")
    return IngestJob(spark, tbl, dl, read_table(spark, small, "keyring"), settings.INGEST), tbl, dl


@pytest.fixture(scope="module")
def batch_result(spark, small):
    job, tbl, dl = _job(spark, small, fresh("batch"))
    job.run_batch(read_table(spark, small, "broker_messages"), 0)
    return tbl, dl


def test_ingest_law_and_rerun(spark, small, batch_result):
    tbl, dl = batch_result
    raw = read_table(spark, small, "broker_messages")
    n_dead = dl.read().count()
    stored_keys = read_table(spark, small, "stored_events").select("stream_name", "stream_sequence").distinct()
    events = tbl.read()
    assert events.count() == events.select("stream_name", "stream_sequence").distinct().count()
    # every input row is either merged (accepted with a position) or dead-lettered
    from eventledger.operators.pipeline import prepare

    prepared = prepare(raw, read_table(spark, small, "keyring"), settings.INGEST)
    merged = prepared.filter(F.col("stage").isNull() & F.col("stream").isNotNull() & F.col("stream_sequence").isNotNull()).count()
    assert merged + n_dead == raw.count()
    # target keys without accepted rows are kept
    assert stored_keys.join(events, ["stream_name", "stream_sequence"], "left_anti").count() == 0
    before = sorted((tuple(r) for r in events.select(*COMPARED).collect()), key=str)
    job = IngestJob(spark, tbl, dl, read_table(spark, small, "keyring"), settings.INGEST)
    assert job.run_batch(raw, 0)["applied"] is False
    assert sorted((tuple(r) for r in tbl.read().select(*COMPARED).collect()), key=str) == before


def test_stream_equals_batch_across_a_failure(spark, small, batch_result):
    tbl_batch, _ = batch_result
    root = fresh("stream")
    job, tbl, dl = _job(spark, small, root)
    calls = {"n": 0}

    def flaky(df, bid):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("injected failure after the first batch")
        job.run_batch(df, int(bid))

    def stream():
        return read_log_stream(spark, table_path(small, "broker_messages"), BROKER_MESSAGES, rows_per_batch=300,
                               progress_path=f"{root}/progress")

    with pytest.raises(Exception):
        drain(stream(), flaky, f"{root}/ckpt")
    drain(stream(), job.for_each_batch(), f"{root}/ckpt")
    got = sorted((tuple(r) for r in tbl.read().select(*COMPARED).collect()), key=str)
    want = sorted((tuple(r) for r in tbl_batch.read().select(*COMPARED).collect()), key=str)
    assert got == want


def test_missing_dead_letter_target_fails_the_batch(spark, small):
    root = fresh("nodl")
    tbl = EventTable(spark, f"{root}/events")
    job = IngestJob(spark, tbl, None, read_table(spark, small, "keyring"), settings.INGEST)
    with pytest.raises(RuntimeError):
        job.run_batch(read_table(spark, small, "broker_messages"), 0)


def test_stream_deduplication_matches_brute_force(spark, small):
    root = fresh("dedup")
    s = read_log_stream(spark, table_path(small, "broker_messages"), BROKER_MESSAGES, rows_per_batch=250)
    keyed = with_idempotency_key(with_payload_presence(normalize_messages(s)))
    out = AppendTable(spark, f"{root}/out")
    drain(deduplicate_stream(keyed, 600), lambda df, bid: out.append_batch(int(bid), df), f"{root}/ckpt")
    got = sorted(r["arrival"] for r in out.read().collect())
    batch = with_idempotency_key(with_payload_presence(normalize_messages(read_table(spark, small, "broker_messages"))))
    rows = sorted(batch.select("arrival", "idempotency_key", F.unix_micros("received_at").alias("us")).collect(), key=lambda r: r["arrival"])
    last, kept = {}, []
    for r in rows:
        k = r["idempotency_key"]
        if k is not None and k in last and r["us"] - last[k] <= 600_000_000:
            continue
        kept.append(r["arrival"])
        if k is not None:
            last[k] = r["us"]
    assert got == sorted(kept)


def test_windowed_summary_equals_batch(spark, small):
    from eventledger.plans import streams

    got = {(r["window_start"], r["stream"]): (r["rows"], r["missing"]) for r in streams.streaming_freshness_windows(spark, small).collect()}
    from eventledger.operators.freshness import with_freshness
    from eventledger.plans.common import stored_at

    f = with_freshness(normalize_messages(read_table(spark, small, "broker_messages")), stored_at())
    want = {
        (r["w"], r["stream"]): (r["rows"], r["missing"])
        for r in f.groupBy(F.window("received_at", "5 minutes").start.alias("w"), "stream").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("created_at").isNull()).alias("missing")
        ).collect()
    }
    assert got == want


def test_hourly_metric_stream_equals_batch(spark, small):
    from eventledger.operators.reports import summarize_metrics
    from eventledger.plans import streams

    got = {(r["window_start"], r["metric"]): (r["kind"], round(r["value"], 6)) for r in streams.metric_summary_hourly_stream(spark, small).collect()}
    samples = read_table(spark, small, "metric_samples").dropDuplicates(["sample_id"]).withColumn(
        "window_start", F.window("recorded_at", "1 hour").start
    )
    want = {(r["window_start"], r["metric"]): (r["kind"], round(r["value"], 6)) for r in summarize_metrics(samples, by=["window_start"]).collect()}
    assert got == want


def test_message_log_quarantine(spark):
    from eventledger.sources.message_log import conform
    from tests.helpers import frame, message

    raw = frame(spark, [message(1), message(2, data=None, headers=None)]).unionByName(
        frame(spark, [message(3)]).withColumn("subject", F.lit(None).cast("string"))
    )
    good, bad = conform(raw)
    assert sorted(r["arrival"] for r in good.collect()) == [1, 2]
    assert [(r["arrival"], r["quarantine_reason"]) for r in bad.collect()] == [(3, "subject_missing")]
    assert good.filter("arrival = 2").first()["data"] == bytearray(b"")


def test_hourly_gate_rates_equal_batch(spark, small):
    from eventledger.plans import gates, streams

    got = {r["window_start"]: (r["fetched"], r["accepted"], r["dead_lettered"]) for r in streams.stream_gate_rates_hourly(spark, small).collect()}
    dead = gates.dead_letter_split(spark, small).select("arrival").withColumn("dead", F.lit(1))
    rows = read_table(spark, small, "broker_messages").join(dead, "arrival", "left")
    want = {
        r["w"]: (r["n"], r["n"] - r["d"], r["d"])
        for r in rows.groupBy(F.window("received_at", "1 hour").start.alias("w")).agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("dead"), F.lit(0)).alias("d")
        ).collect()
    }
    assert got == want


def test_keyed_table_keeps_its_bucket_count(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    root = fresh("kt-buckets")

    def add(cur, inc):
        return cur.unionByName(inc).groupBy("k").agg(F.sum("v").alias("v"))

    KeyedTable(spark, root, schema, ["k"], buckets=4).merge_batch(0, spark.createDataFrame([(i, 1) for i in range(20)], schema), add)
    reopened = KeyedTable(spark, root, schema, ["k"], buckets=32)
    reopened.merge_batch(1, spark.createDataFrame([(3, 1)], schema), add)
    got = {r["k"]: r["v"] for r in reopened.read().collect()}
    assert reopened.buckets == 4 and got[3] == 2 and len(got) == 20


def _folder_bytes(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_batches_write_what_they_bring_and_compaction_changes_nothing(spark, small):
    root = fresh("small-batch")
    job, tbl, _ = _job(spark, small, root)
    raw = read_table(spark, small, "broker_messages")
    job.run_batch(raw, 0)
    whole = _folder_bytes(f"{root}/events")
    job.run_batch(raw.where("arrival % 100 = 0"), 1)
    assert _folder_bytes(f"{root}/events") - whole < whole / 8
    before = sorted((tuple(r) for r in tbl.read().collect()), key=str)
    tbl.compact()
    assert tbl.compacted.batches() == [1] and sorted((tuple(r) for r in tbl.read().collect()), key=str) == before


def test_stored_rows_without_a_position_survive(spark, odd):
    stored = read_table(spark, odd, "stored_events")
    job = IngestJob(spark, tbl := EventTable(spark, f"{fresh('null-position')}/events", stored), AppendTable(spark, fresh("null-dl")), read_table(spark, odd, "keyring"), settings.INGEST)
    job.run_batch(read_table(spark, odd, "broker_messages"), 0)
    no_position = "stream_name is null or stream_sequence is null"
    expected = stored.where(no_position).distinct()
    assert expected.count() > 0 and tbl.read().where(no_position).exceptAll(expected).count() == 0 == expected.exceptAll(tbl.read()).count()


def test_late_rows_with_new_keys_are_kept(spark):
    import datetime as dt

    from tests.helpers import T0, frame, message

    log = fresh("late-log")
    rows = [message(i, seq=i, received_at=T0 + dt.timedelta(minutes=m)) for i, m in enumerate([0, 200, 201, 115, 116, 203, 0])]
    rows += [message(7, seq=0, received_at=T0 + dt.timedelta(minutes=5)), message(8, seq=3, received_at=T0 + dt.timedelta(minutes=126))]
    frame(spark, rows).repartition(1).sortWithinPartitions("arrival").write.mode("append").parquet(log)
    for per_batch in (1, 4, 100):
        root = fresh("late")
        keyed = with_idempotency_key(with_payload_presence(normalize_messages(read_log_stream(spark, log, BROKER_MESSAGES, rows_per_batch=per_batch, progress_path=f"{root}/progress"))))
        out = AppendTable(spark, f"{root}/out")
        drain(deduplicate_stream(keyed, 600), lambda df, bid, out=out: out.append_batch(int(bid), df), f"{root}/ckpt")
        assert sorted(r["arrival"] for r in out.read().collect()) == [0, 1, 2, 3, 4, 5, 6, 8]


def test_a_wrong_clock_affects_its_own_row_only(spark):
    import datetime as dt

    from tests.helpers import T0, frame, message

    log, day = fresh("clock-log"), dt.timedelta(days=1)
    rows = [message(i, seq=i, received_at=T0 + dt.timedelta(seconds=i)) for i in range(20)]
    rows.append(message(20, seq=100, received_at=dt.datetime(2099, 1, 1)))
    rows += [message(21 + i, seq=i, received_at=T0 + dt.timedelta(seconds=60 + i)) for i in range(20)]  # redeliveries
    rows += [message(41 + i, seq=200 + i, received_at=T0 + 3 * day + dt.timedelta(seconds=i)) for i in range(30)]
    frame(spark, rows).repartition(1).sortWithinPartitions("arrival").write.mode("append").parquet(log)
    for per_batch in (7, 100):
        root = fresh("clock")
        keyed = with_idempotency_key(with_payload_presence(normalize_messages(read_log_stream(spark, log, BROKER_MESSAGES, rows_per_batch=per_batch, progress_path=f"{root}/progress"))))
        out = AppendTable(spark, f"{root}/out")
        drain(deduplicate_stream(keyed, 600, buckets=1), lambda df, bid, out=out: out.append_batch(int(bid), df), f"{root}/ckpt")
        assert sorted(r["arrival"] for r in out.read().collect()) == [*range(21), *range(41, 71)]


def test_keys_are_forgotten_after_the_horizon():
    import pandas as pd

    from eventledger.streaming.dedup import _dedupe_bucket

    class State:
        exists, held = False, None

        @property
        def get(self):
            return self.held

        def update(self, value):
            self.exists, self.held = True, value

    state, judge = State(), _dedupe_bucket(600, 1000)
    for batch in range(40):
        start = batch * 100
        times = [start + i for i in range(30)] + [10**15]  # one wrong clock in every batch
        rows = pd.DataFrame({"arrival": range(start, start + 31), "idempotency_key": [f"{batch}-{i}" for i in range(31)], "received_us": times, "received_at": pd.to_datetime(times, unit="us")})
        assert len(pd.concat(judge(("b",), iter([rows]), state))) == 31
    assert len(state.held[0]) < 31 * 13
