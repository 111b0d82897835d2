"""Waits of a fan-out on one clock: required targets first, then a bounded time for each optional one."""

import concurrent.futures as cf
import threading
import time

import pytest

from eventledger.sinks.fanout import RequiredTargetFailed, settle, write_fan_out


def run(targets, required, timeout_s, wait_s):
    """Targets are seconds until they end, negative for a failure; returns statuses, cancelled targets and the time taken."""
    stop = {sink: threading.Event() for sink in targets}
    cancelled = []

    def target(sink, seconds):
        stop[sink].wait(abs(seconds))
        if seconds < 0:
            raise OSError("made up for the test")

    def cancel(sink):
        cancelled.append(sink)
        stop[sink].set()

    start = time.monotonic()
    with cf.ThreadPoolExecutor(len(targets)) as pool:
        futures = {sink: pool.submit(target, sink, seconds) for sink, seconds in targets.items()}
        try:
            return settle(futures, required, cancel, timeout_s, wait_s), cancelled, time.monotonic() - start
        except RequiredTargetFailed:
            return None, sorted(cancelled), time.monotonic() - start


def test_optional_targets_share_one_clock():
    ended, cancelled, took = run({"a": 30, "b": 30, "c": 0.1, "r": 0.2}, {"r"}, 0.6, 9)
    assert ended == {"r": "committed", "a": "timed_out", "b": "timed_out", "c": "committed"}
    assert cancelled == ["a", "b"] and took < 2


def test_a_required_failure_ends_the_batch_at_once():
    ended, cancelled, took = run({"slow": 30, "r1": 30, "r2": -0.1}, {"r1", "r2"}, 60, 60)
    assert ended is None and cancelled == ["r1", "slow"] and took < 2


def test_required_targets_have_no_limit_and_optional_failures_do_no_harm():
    ended, _, _ = run({"r": 0.8, "bad": -0.1, "late": 1.0}, {"r"}, 0.3, 0.1)
    assert ended == {"r": "committed", "bad": "failed", "late": "timed_out"}


def test_rows_of_a_slow_target_time_out(spark):
    rows = spark.createDataFrame([(1, "fast", True), (1, "slow", False), (2, "fast", True)], "arrival long, sink string, required boolean").checkpoint()

    def fast(df):
        return df.selectExpr("arrival", "'committed' as status")

    def slow(df):
        time.sleep(6)
        return fast(df)

    got = {(r["arrival"], r["sink"]): r["status"] for r in write_fan_out(rows, {"slow": slow, "fast": fast}, 3.0).collect()}
    assert got == {(1, "fast"): "committed", (2, "fast"): "committed", (1, "slow"): "timed_out"}


def test_a_failed_required_target_fails_the_rows(spark):
    rows = spark.createDataFrame([(1, "r", True)], "arrival long, sink string, required boolean").checkpoint()

    def broken(df):
        raise OSError("made up for the test")

    with pytest.raises(RequiredTargetFailed):
        write_fan_out(rows, {"r": broken})
