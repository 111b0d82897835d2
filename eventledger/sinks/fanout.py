"""Fan-out: deliver each message to every routed destination, all targets started together.

Every target writer is a Spark job on the same checkpointed rows, started from its own thread with a job tag.  One clock
runs for all of them from the common start.  The batch first waits for its required targets; one that fails ends the
batch at once: every other job is interrupted, and the batch is retried whole.  Then the optional targets get what is
left of their timeout, but no more than a bounded wait each; the job of one that takes longer is interrupted, and its
rows end ``timed_out``.  These are the rules by which ``plans.audits.fan_out_outcomes`` judges recorded runs.  Writes are
not atomic across targets; each writer is idempotent.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Writer = Callable[[DataFrame], DataFrame]


class RequiredTargetFailed(RuntimeError):
    pass


def deliver(rows: DataFrame, writers: dict[str, Writer], optional_timeout_s: float = 600.0, attempts: int = 3, optional_wait_s: float = 600.0) -> DataFrame:
    """``write_fan_out``, again for the whole batch while a required target fails, at most ``attempts`` times."""
    for attempt in range(1, attempts + 1):
        try:
            return write_fan_out(rows, writers, optional_timeout_s, optional_wait_s).checkpoint()
        except RequiredTargetFailed:
            if attempt == attempts:
                raise
    raise ValueError("at least one attempt is needed")


def settle(running: dict[str, cf.Future], required: set[str], cancel: Callable[[str], None], timeout_s: float, wait_s: float) -> dict[str, str]:
    """How each running target ended: ``committed``, ``failed`` or ``timed_out``; optional ones are taken in the given order.

    ``cancel`` is called for every target that is not waited for any longer.
    """
    start = time.monotonic()
    finished: dict[cf.Future, float] = {}
    for future in running.values():
        future.add_done_callback(lambda f: finished.setdefault(f, time.monotonic() - start))
    names = {future: sink for sink, future in running.items()}
    for future in cf.as_completed([f for sink, f in running.items() if sink in required]):
        if future.exception():
            for other in (sink for sink, f in running.items() if not f.done()):
                cancel(other)
            raise RequiredTargetFailed(f"required target {names[future]} failed") from future.exception()
    ended = {sink: "committed" for sink in running if sink in required}
    clock = time.monotonic() - start if ended else 0.0
    for sink, future in running.items():
        if sink in required:
            continue
        limit = clock + min(wait_s, max(0.0, timeout_s - clock))
        cf.wait([future], timeout=max(0.0, start + limit - time.monotonic()))
        if future.done() and finished.get(future, limit) <= limit:
            ended[sink] = "failed" if future.exception() else "committed"
            clock = max(clock, finished.get(future, limit))
        else:
            cancel(sink)
            ended[sink], clock = "timed_out", limit
    return ended


def write_fan_out(rows: DataFrame, writers: dict[str, Writer], optional_timeout_s: float = 600.0, optional_wait_s: float = 600.0) -> DataFrame:
    """``rows`` has one row per (message, sink) with ``arrival``, ``sink``, ``required``; returns
    ``arrival, sink, required, status`` (``committed``, ``failed`` or ``timed_out``)."""
    spark = rows.sparkSession
    required = {r["sink"] for r in rows.filter("required").select("sink").distinct().collect()}  # one per configured destination
    tags = {sink: f"fanout-{sink}-{uuid.uuid4().hex[:8]}" for sink in writers}

    def run(sink: str) -> DataFrame:
        spark.addTag(tags[sink])
        try:
            return writers[sink](rows.filter(F.col("sink") == sink)).checkpoint()
        finally:
            spark.removeTag(tags[sink])

    pool = cf.ThreadPoolExecutor(max_workers=max(1, len(writers)))
    running = {sink: pool.submit(run, sink) for sink in writers}
    try:
        statuses = settle(running, required, lambda sink: spark.interruptTag(tags[sink]), optional_timeout_s, optional_wait_s)
    finally:
        pool.shutdown(wait=False, cancel_futures=True)  # an interrupted writer may take its time; nobody waits for it
    results = {sink: future.result() for sink, future in running.items() if statuses[sink] == "committed"}
    parts = []
    for sink in writers:
        sub = rows.filter(F.col("sink") == sink).select("arrival", "sink", "required")
        if sink in results:
            per_row = results[sink].groupBy("arrival").agg(F.min("status").alias("status"))
            parts.append(sub.join(per_row, "arrival", "left").withColumn("status", F.coalesce("status", F.lit("failed"))))
        else:
            parts.append(sub.withColumn("status", F.lit(statuses[sink])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
