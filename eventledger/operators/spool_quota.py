"""Admission of record batches to spools with quotas: each spool takes or refuses its batches whole, in order.

Whether a record is new depends on which earlier batches were taken, so a spool's batches are judged one after another.
What that needs is made small first: records that were offered in the same batches, as a repeated batch's are, share one
line with their sums.  Lines of a spool are then read in batch order as a stream; only the ids of taken lines that are
offered again stay in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECISIONS = "spool_name string, batch_id long, status string, offered long, stored_records long, held_records long, held_bytes long"


class Spool:
    """What one spool holds while its batches are judged."""

    def __init__(self, max_records: float, max_bytes: float, refuses_repeats: bool, known: bool):
        self.max_records, self.max_bytes, self.refuses_repeats, self.known = max_records, max_bytes, refuses_repeats, known
        self.records = self.bytes = 0
        self.lines: set[str] = set()

    def judge(self, lines: list) -> tuple[str, int, int]:
        """Status, offered rows and stored records of a batch, given as its lines."""
        offered = sum(line.offered for line in lines)
        new = [line for line in lines if line.line not in self.lines]
        if not self.known or (self.refuses_repeats and (len(new) < len(lines) or any(line.offered > line.records for line in lines))):
            return "rejected", offered, 0
        rows, size = sum(line.offered for line in new), sum(line.offered_bytes for line in new)
        if new and (self.records + rows > self.max_records or self.bytes + size > self.max_bytes):
            return "refused", offered, 0
        stored = sum(line.records for line in new)
        self.records += stored
        self.bytes += sum(line.first_bytes for line in new)
        self.lines.update(line.line for line in new if line.again)
        return "stored", offered, stored


def _judge_sorted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decisions over lines that come ordered by spool and batch."""
    name = spool = batch = None
    lines: list = []
    made: list[tuple] = []

    def close() -> None:
        if lines:
            status, offered, stored = spool.judge(lines)
            made.append((name, batch, status, offered, stored, spool.records, spool.bytes))
            lines.clear()

    columns = [c.split(" ")[0] for c in DECISIONS.split(", ")]
    for frame in frames:
        for line in frame.itertuples(index=False):
            if spool is None or line.spool_name != name or line.batch_id != batch:
                close()
                if spool is None or line.spool_name != name:
                    spool = Spool(line.max_records, line.max_bytes, line.duplicate_policy == "fail", bool(line.known))
                name, batch = line.spool_name, line.batch_id
            lines.append(line)
        yield pd.DataFrame(made, columns=columns)
        made.clear()
    close()
    yield pd.DataFrame(made, columns=columns)


def offers_by_record(offers: DataFrame) -> DataFrame:
    """One row per spool, batch and key: how often it was offered, and its smallest offer."""
    return offers.groupBy("spool_name", "batch_id", "idempotency_key_sha256").agg(
        F.count("*").alias("offered"),
        F.sum("record_bytes").alias("offered_bytes"),
        F.min(F.struct("offer_id", "record_bytes")).alias("first"),
    )


def judge_batches(records: DataFrame, spools: DataFrame) -> DataFrame:
    """The decision on every batch of ``records`` (from ``offers_by_record``), and what its spool holds after it."""
    spool_key = ["spool_name", "idempotency_key_sha256"]
    history = records.groupBy(*spool_key).agg(F.array_sort(F.collect_list("batch_id")).alias("batches"))
    history = history.select(*spool_key, F.sha2(F.to_json("batches"), 256).alias("line"), F.array_max("batches").alias("_last"))
    lines = records.join(history, spool_key).groupBy("spool_name", "batch_id", "line").agg(
        F.count("*").alias("records"),
        F.sum("offered").alias("offered"),
        F.sum("offered_bytes").alias("offered_bytes"),
        F.sum("first.record_bytes").alias("first_bytes"),
        F.first(F.col("_last") > F.col("batch_id")).alias("again"),
    )
    quotas = spools.select("spool_name", "max_records", "max_bytes", "duplicate_policy", F.lit(True).alias("known"))
    lines = lines.join(quotas, "spool_name", "left").fillna({"known": False, "max_records": 0, "max_bytes": 0})
    return lines.repartition("spool_name").sortWithinPartitions("spool_name", "batch_id").mapInPandas(_judge_sorted, DECISIONS)


def stored_records(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """The records that the stored batches added, each from its first stored batch and smallest offer there."""
    taken = records.join(decisions.where("status = 'stored'").select("spool_name", "batch_id"), ["spool_name", "batch_id"])
    first = taken.groupBy("spool_name", "idempotency_key_sha256").agg(F.min(F.struct("batch_id", "first")).alias("_f"))
    return first.select("spool_name", "idempotency_key_sha256", "_f.batch_id", "_f.first.offer_id", "_f.first.record_bytes")
