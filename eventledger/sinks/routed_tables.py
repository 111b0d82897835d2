"""Several event tables that one commit changes together, each keyed in its own way.

The rows of a batch lie in one folder, ordered by table, and one marker commits them: they appear in all tables or in
none, wherever a run stops.  Each delivery is stored once, whatever batches the log is cut into and however often it is
read; readers keep the last one of every key.  ``compact`` folds the deliveries into one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.operators.pipeline import IngestConfig
from eventledger.operators.routing import TableRoute, route_tables
from eventledger.sinks.event_rows import to_event_rows
from eventledger.sinks.table import AppendTable
from eventledger.sources.tables import EVENT_COLUMNS, STORED_EVENTS

STRATEGIES = ("stream_sequence", "message_id")
# the parts of a key that a table's strategy leaves out are null
KEY = T.StructType().add("stream", "string").add("stream_sequence", "long").add("message_id", "string")
_DELIVERIES = T.StructType([
    T.StructField("row_key", KEY),
    T.StructField("arrival", T.LongType()),
    *STORED_EVENTS.fields,
    T.StructField("target_table", T.StringType()),
])
_ROWS = T.StructType([*_DELIVERIES.fields, T.StructField("deliveries", T.LongType())])
_PLACE = ["target_table", "row_key"]


class RoutedTables:
    """A destination for ingest: the first route whose pattern fits a subject names its table and key strategy."""

    def __init__(self, spark: SparkSession, root: str, routes: tuple[TableRoute, ...], default: TableRoute, cfg: IngestConfig, compact_every: int = 100):
        if unknown := {r.key_strategy for r in (*routes, default)} - set(STRATEGIES):
            raise ValueError(f"unknown key strategies {sorted(unknown)}")
        self.routes, self.default, self.cfg, self.compact_every = list(routes), default, cfg, compact_every
        self.deliveries = AppendTable(spark, f"{root}/deliveries")
        self.folded = AppendTable(spark, f"{root}/folded")

    def next_batch(self) -> int:
        """A batch id that was not used yet."""
        return max(self.deliveries.batches(), default=-1) + 1

    def judge(self, rows: DataFrame) -> DataFrame:
        """Add the table, and the reason to refuse rows that lack a part of its key."""
        by_id = F.col("key_strategy") == "message_id"
        no_position = F.col("stream").isNull() | F.col("stream_sequence").isNull()
        reason = F.when(by_id & F.col("message_id").isNull(), F.lit("message_id_missing")).when(~by_id & no_position, F.lit("stream_metadata_missing"))
        return route_tables(rows, self.routes, self.default).withColumn("sink_reason", reason)

    def write(self, batch_id: int, rows: DataFrame) -> bool:
        if self.deliveries.has(batch_id):
            return False
        by_id = F.col("key_strategy") == "message_id"
        key = F.struct(
            F.when(~by_id, F.col("stream")).alias("stream"), F.when(~by_id, F.col("stream_sequence")).alias("stream_sequence"), F.when(by_id, F.col("message_id")).alias("message_id")
        ).alias("row_key")
        made = to_event_rows(rows.withColumn("row_key", key), self.cfg.stored_at(), custody=self.cfg.custody, keep=("row_key", "arrival", "target_table"))
        if self.deliveries.batches():
            first, last = rows.agg(F.min("arrival"), F.max("arrival")).first()
            if first is not None:  # the range lets Parquet skip the files of other batches
                known = self.deliveries.read(_DELIVERIES).where(F.col("arrival").between(first, last)).select("arrival")
                made = made.join(known, "arrival", "left_anti")
        stored = self.deliveries.append_batch(batch_id, made.sortWithinPartitions("target_table"))
        if len(self._newer()) >= self.compact_every:
            self.compact()
        return stored

    def _newer(self) -> list[int]:
        folded = max(self.folded.batches(), default=-1)
        return [b for b in self.deliveries.batches() if b > folded]

    def read(self, target_table: str | None = None) -> DataFrame:
        """One row per table and key: the event columns and ``arrival`` of the last delivery, and how many ``deliveries`` there were."""
        names = [f.name for f in _ROWS.fields]
        folded = self.folded.batches()
        base = self.folded.read(_ROWS, only=[max(folded)] if folded else [])
        newer = self._newer()
        new = self.deliveries.read(_DELIVERIES, only=newer)
        if target_table is not None:  # the files are ordered by table, so Parquet skips most of the rest
            base, new = base.where(F.col("target_table") == target_table), new.where(F.col("target_table") == target_table)
        rest = ["arrival", *EVENT_COLUMNS]
        new = new.groupBy(*_PLACE).agg(F.max_by(F.struct(*rest), "arrival").alias("_new"), F.count("*").alias("_many"))
        if folded:
            held = base.select(*_PLACE, F.struct(*rest).alias("_old"), F.col("deliveries").alias("_before"))
            new = new.join(held, _PLACE, "left")
            newest = F.when(F.col("_old.arrival") > F.col("_new.arrival"), F.col("_old")).otherwise(F.col("_new"))
            new = new.select(*_PLACE, newest.alias("_new"), (F.col("_many") + F.coalesce("_before", F.lit(0))).alias("_many"))
            base = base.join(new.select(*_PLACE), _PLACE, "left_anti")
        rows = new.select(*_PLACE, "_new.*", F.col("_many").alias("deliveries")).select(*names)
        return base.select(*names).unionByName(rows) if folded else rows

    def compact(self) -> None:
        """Store the tables as they read now, so that readers only aggregate what comes later."""
        batches = self.deliveries.batches()
        if batches:
            self.folded.append_batch(max(batches), self.read().sortWithinPartitions("target_table"))
