"""Dropping redeliveries from a message stream within a horizon on receive time.

Rows are taken in arrival order; a row is dropped when the last kept row with the same idempotency key
was received at most ``horizon`` before it.  Rows without a key are always kept.

State is keyed by a hash bucket of the idempotency key (``buckets`` groups, fixed when the stream first
starts), so one Python call handles every key of a bucket in a micro-batch.  A bucket's state maps keys to the
receive time of their last kept row.  No watermark stands before the state, so late rows are judged like all others.

A bucket's clock is the median receive time of its latest ``CLOCK_ROWS`` rows.  So a few rows with a wrong receive time,
however far in the future, can't move it.  A key is forgotten once the clock is ``horizon`` plus
``lateness`` past the time at which the key's last row was kept, whatever time that row itself names.  State is thus
bounded by the keys of that time; for rows still later, keyed writes (insert-ignore) remain the guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUT_SCHEMA = "arrival bigint, idempotency_key string, received_at timestamp"
STATE_SCHEMA = "keys array<string>, last_kept_us array<bigint>, kept_at_clock array<bigint>, latest_us array<bigint>"
CLOCK_ROWS = 25


def _dedupe_bucket(horizon_us: int, keep_us: int):
    def fn(bucket, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        last: dict[str, tuple[int, int]] = {}
        latest: list[int] = []
        if state.exists:
            keys, times, clocks, latest = state.get
            last = dict(zip(keys, zip(times, clocks)))
        rows = pd.concat(frames)
        if pd.isna(rows["idempotency_key"].iloc[0]):  # a group of rows without a key
            yield rows[["arrival", "idempotency_key", "received_at"]]
            return
        rows = rows.sort_values("arrival")
        received = [int(t) for t in rows["received_us"]]
        latest = [*latest, *received][-CLOCK_ROWS:]
        clock = sorted(latest)[(len(latest) - 1) // 2]
        keep = []
        for key, rec_us in zip(rows["idempotency_key"], received):
            prev = last.get(key)
            keep.append(prev is None or rec_us - prev[0] > horizon_us)
            if keep[-1]:
                last[key] = (rec_us, clock)
        last = {k: (t, min(c, clock)) for k, (t, c) in last.items() if clock - c <= keep_us}
        state.update((list(last), [t for t, _ in last.values()], [c for _, c in last.values()], latest))
        out = rows[keep]
        if len(out):
            yield out[["arrival", "idempotency_key", "received_at"]]

    return fn


def deduplicate_stream(keyed: DataFrame, horizon_seconds: int = 600, key: str = "idempotency_key", buckets: int = 512, lateness_seconds: int = 86_400) -> DataFrame:
    """Kept rows of a stream with ``arrival``, ``key`` and ``received_at`` columns."""
    horizon_us = horizon_seconds * 1_000_000
    has_key = F.col(key).isNotNull()
    # rows without a key have groups of their own, which keep no state: a union with them would read and compute the stream twice
    bucket = F.when(has_key, F.pmod(F.xxhash64(key), F.lit(buckets))).otherwise(-1 - F.pmod(F.xxhash64("arrival"), F.lit(buckets)))
    rows = keyed.select("arrival", F.col(key).alias("idempotency_key"), "received_at", F.unix_micros("received_at").alias("received_us"), bucket.alias("_bucket"))
    return rows.groupBy("_bucket").applyInPandasWithState(
        _dedupe_bucket(horizon_us, horizon_us + lateness_seconds * 1_000_000), OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
