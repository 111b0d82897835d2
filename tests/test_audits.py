"""Audit and planning jobs against plain re-computation over whole tables."""

import collections
import hashlib
import os

import pytest
from eventledger.plans import audits
from eventledger.sources.tables import read_table
from tests.test_brute_force import load, metadata


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_backfill_plan(spark, folder):
    log, stored, dead, spool = (read_table(spark, folder, t) for t in ("broker_messages", "stored_events", "dead_letters", "spool_records"))
    known = {tuple(r) for r in stored.select("stream_name", "stream_sequence").collect()} | {tuple(r) for r in dead.select("stream", "stream_sequence").collect()}
    hashes = {r[0] for r in spool.select("idempotency_key_sha256").collect()}
    positions = collections.defaultdict(list)
    for stream, sequence, received in log.select("stream", "stream_sequence", "received_at").collect():
        if stream is not None and sequence is not None and sequence >= 0:
            positions[stream, sequence].append(received)
    runs, last = [], None
    for (stream, sequence), times in sorted(positions.items()):
        settled = (stream, sequence) in known or hashlib.sha256(f"stream-sequence:{stream}:{sequence}".encode()).hexdigest() in hashes
        if settled:
            last = None
            continue
        if last is None or last[0] != stream:
            runs.append(last := [stream, sequence, sequence, 0, 0, times[0], times[0]])
        last[2] = sequence
        last[3] += 1
        last[4] += len(times)
        last[5], last[6] = min([last[5], *times]), max([last[6], *times])
    assert runs and sorted(tuple(r) for r in audits.backfill_plan(spark, folder).collect()) == sorted(map(tuple, runs))


def test_fan_out_outcomes(spark, folder, tmp_path):
    batches = collections.defaultdict(list)
    for r in read_table(spark, folder, "target_runs").collect():
        batches[r["batch_id"]].append(r)
    expected, due = {}, set()
    for batch, rows in batches.items():
        rows.sort(key=lambda r: (r["position"], r["run_id"]))
        needed = [any(p["required"] for p in r["policies"]) for r in rows]
        broken = next((r["run_id"] for r, n in zip(rows, needed, strict=True) if n and r["error_type"] is not None), None)
        clock = max([0, *(r["finished_after_ms"] for r, n in zip(rows, needed, strict=True) if n)])
        ended = {}
        for r, n in zip(rows, needed, strict=True):
            if n:
                ended[r["run_id"]] = "committed"
                continue
            wait, timeout = (max((p[k] or 0 for p in r["policies"]), default=0) for k in ("minimum_wait_ms", "timeout_ms"))
            limit = clock + min(wait, max(0, timeout - clock))
            if r["finished_after_ms"] <= limit:
                ended[r["run_id"]] = "committed" if r["error_type"] is None else "failed"
                clock = max(clock, r["finished_after_ms"])
            else:
                ended[r["run_id"]], clock = "timed_out", limit
        for r, n in zip(rows, needed, strict=True):
            status = ended[r["run_id"]] if broken is None else "failed" if r["run_id"] == broken else None
            expected[r["run_id"]] = (batch, r["sink"], n, status, clock if broken is None else None)
        due |= {batch} if broken is not None else set()
    got = {r["run_id"]: tuple(r)[1:] for r in audits.fan_out_outcomes(spark, folder, f"file://{tmp_path}").collect()}
    assert got == expected
    assert {r["batch_id"] for r in spark.read.parquet(f"{tmp_path}/due/attempts/*").collect()} == due
