"""Ingest of message batches into a destination and the dead-letter table.

``IngestJob.run_batch`` is the unit of work for both the batch run and ``foreachBatch`` of a stream:

1. the prepared batch is checkpointed once, so both writes see the same rows even if an executor is
   lost and the batch is recomputed (clocks and nonces would otherwise change);
2. dead letters are appended to their table;
3. the other rows go to the destination: by default the event table, last arrival winning.
Both writes are committed under the batch id, and so are the batch's counts, which Spark observes in step 1 at no extra
pass: summed over batches they are the running totals of a stream, whatever was repeated after failures.
A stream's offsets are committed by Spark only after ``run_batch`` returns, so a failure replays the
batch and the batch-id checks make the replay harmless.  With no dead-letter target a batch holding
rejected rows fails instead of skipping them.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.gates import dead_letter_records
from eventledger.operators.pipeline import IngestConfig, prepare
from eventledger.operators.reports import outcome_counts
from eventledger.sinks.event_rows import to_event_rows
from eventledger.sinks.event_table import EventTable
from eventledger.sinks.table import AppendTable


class Destination(Protocol):
    """Where accepted messages go; a user's own class with these two methods can take the event table's place."""

    def judge(self, rows: DataFrame) -> DataFrame:
        """Add ``sink_reason``, why a row can't be stored here (null: it can), and columns that ``write`` needs."""

    def write(self, batch_id: int, rows: DataFrame) -> bool:
        """Store the rows of one batch, all or none; False, and no change, when the batch was stored before."""


def position_missing() -> "F.Column":
    """The reason to refuse a row without a stream position, else null."""
    return F.when(F.col("stream").isNull() | F.col("stream_sequence").isNull(), F.lit("stream_metadata_missing"))


class EventDestination:
    """Accepted messages as rows of an event table."""

    def __init__(self, table: EventTable, cfg: IngestConfig):
        self.table, self.cfg = table, cfg

    def judge(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("sink_reason", position_missing())

    def write(self, batch_id: int, rows: DataFrame) -> bool:
        return self.table.apply_batch(batch_id, to_event_rows(rows, self.cfg.stored_at(), custody=self.cfg.custody))


class IngestJob:
    def __init__(self, spark: SparkSession, target: EventTable | Destination, dead_letters: AppendTable | None, keyring: DataFrame, cfg: IngestConfig,
                 counts: AppendTable | None = None):
        self.spark = spark
        self.destination = EventDestination(target, cfg) if isinstance(target, EventTable) else target
        self.dead_letters = dead_letters
        self.keyring = keyring
        self.cfg = cfg
        self.counts = counts

    def run_batch(self, raw: DataFrame, batch_id: int, apply_gates: bool = True) -> dict:
        """Ingest one batch; ``apply_gates=False`` stores every row that the destination takes (for replays of rows that
        already passed the gates, such as spool records).

        ``last_rows`` then holds the prepared rows, with ``stage`` and ``reason`` of those that were dead-lettered.
        """
        prepared = prepare(raw, self.keyring, self.cfg)
        if not apply_gates:
            prepared = prepared.withColumn("stage", F.lit(None).cast("string")).withColumn("reason", F.lit(None).cast("string"))
        judged = self.destination.judge(prepared)
        accepted = F.col("stage").isNull()
        judged = judged.withColumn("reason", F.when(accepted, F.col("sink_reason")).otherwise(F.col("reason")))
        judged = judged.withColumn("stage", F.when(accepted & F.col("sink_reason").isNotNull(), F.lit("sink")).otherwise(F.col("stage")))
        seen = Observation()
        self.last_rows = judged.drop("sink_reason").observe(seen, *outcome_counts()).checkpoint()
        # Spark observes nothing when it finds that a batch has no rows
        counts = seen.get or self.last_rows.agg(*outcome_counts()).first().asDict()
        rejected, n_rejected = self.last_rows.filter(F.col("stage").isNotNull()), counts["dead_lettered"]
        if n_rejected and self.dead_letters is None:
            raise RuntimeError(f"batch {batch_id}: {n_rejected} rejected rows and no dead-letter target")
        if n_rejected:
            self.dead_letters.append_batch(batch_id, dead_letter_records(rejected, dead_lettered_at=F.col("received_at")))
        applied = self.destination.write(batch_id, self.last_rows.filter(F.col("stage").isNull()))
        if self.counts:
            self.counts.append_batch(batch_id, self.spark.createDataFrame(list(counts.items()), "metric string, value long"))
        return {"batch_id": batch_id, "rejected": n_rejected, "applied": applied}

    def for_each_batch(self):
        return lambda df, batch_id: self.run_batch(df, int(batch_id))
