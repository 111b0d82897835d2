"""An index of an event table by the ids that its events carry.

Finding the events of one correlation in the table itself reads every row and parses its context.  The index holds one
entry per event and id (correlation, causation, mission, tasking, track, message id, subject) with all that a lookup
shows.  Entries are sorted by id and every file has a Bloom filter on it, so a lookup reads the few files that hold the
id.  A batch adds sorted files of its own; after ``fold_every`` batches they are folded into one sorted set.

An event that a later batch replaces may lose an id.  The index therefore also holds the ids of each stream position,
sorted by sequence: a batch reads those in its own range of sequences, which for new messages is next to nothing, and
adds an entry that ends each lost id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.operators.lookup import CONTEXT_FIELDS, check_lookup, context_keys, context_string, lineage_order, oldest
from eventledger.sinks.table import AppendTable

POSITION = ["stream_name", "stream_sequence", "unplaced"]
SHOWN = ["subject", "message_id", "received_at_epoch_ns", "stored_at_epoch_ns", "context_keys"]
ENTRIES = T.StructType([
    T.StructField("id", T.StringType()),  # field=value
    T.StructField("stream_name", T.StringType()),
    T.StructField("stream_sequence", T.LongType()),
    T.StructField("unplaced", T.StringType()),  # tells events without a stream position apart; null for all others
    T.StructField("subject", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at_epoch_ns", T.LongType()),
    T.StructField("stored_at_epoch_ns", T.LongType()),
    T.StructField("context_keys", T.ArrayType(T.StringType())),
    T.StructField("ended", T.BooleanType()),  # the event at this position has lost the id
])
HELD = T.StructType([
    T.StructField("stream_name", T.StringType()),
    T.StructField("stream_sequence", T.LongType()),
    T.StructField("ids", T.ArrayType(T.StringType())),
])


def event_ids() -> Column:
    """The ids of an event as ``field=value`` texts."""
    values = {f: context_string(F.col("mission_metadata_json"), f) for f in CONTEXT_FIELDS} | {f: F.col(f) for f in ("message_id", "subject")}
    return F.array_compact(F.array(*[F.concat(F.lit(f"{f}="), v) for f, v in values.items()]))


class _Versions:
    """Sorted rows in batches, of which the newest counts for each key; old batches are folded into one."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], order: list[str], options: dict[str, str]):
        self.schema, self.keys, self.order, self.options = schema, keys, order, options
        self.batches = AppendTable(spark, f"{root}/batches")
        self.folded = AppendTable(spark, f"{root}/folded")

    def append(self, table: AppendTable, batch_id: int, rows: DataFrame) -> bool:
        # ranges over all of ``order``: an id that very many events share is spread over several files
        ordered = rows.select(*self.schema.fieldNames()).repartitionByRange(*self.order).sortWithinPartitions(*self.order)
        return table.append_batch(batch_id, ordered, options=self.options)

    def waiting(self) -> list[int]:
        """The batches that are not folded yet."""
        last = max(self.folded.batches(), default=-1)
        return [b for b in self.batches.batches() if b > last]

    def read(self, where: Column, before: int | None = None) -> DataFrame:
        """The newest row of each key among those that meet ``where``, a condition on key columns."""
        newer = [b for b in self.waiting() if before is None or b < before]
        rows = self.batches.read(self.schema, only=newer).where(where)
        if folds := self.folded.batches():
            rows = rows.unionByName(self.folded.read(self.schema, only=[max(folds)]).where(where))
        rest = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in rest])

    def fold(self, keep: Column) -> None:
        """Write the rows as they read now, those that meet ``keep``, as one sorted set."""
        if waiting := self.waiting():
            self.append(self.folded, max(waiting), self.read(F.lit(True)).where(keep))


class LineageIndex:
    """Events by id, below ``root``; ``EventTable`` keeps it in step when it is given one."""

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 100):
        bloom = {"parquet.bloom.filter.enabled#id": "true"}
        self.entries = _Versions(spark, f"{root}/entries", ENTRIES, ["id", *POSITION], ["id", "received_at_epoch_ns", "stream_sequence"], bloom)
        self.held = _Versions(spark, f"{root}/held", HELD, POSITION[:2], ["stream_sequence", "stream_name"], {})
        self.fold_every = fold_every

    def has(self, batch_id: int) -> bool:
        return self.entries.batches.has(batch_id) and self.held.batches.has(batch_id)

    def apply_batch(self, batch_id: int, events: DataFrame) -> bool:
        """Index the events of one batch, one per stream position; False when that was done before.

        Both parts depend on earlier batches only, so a run that stopped between them is finished by its repetition.
        """
        if self.has(batch_id):
            return False
        placed = F.col("stream_name").isNotNull() & F.col("stream_sequence").isNotNull()
        row = F.sha2(F.to_json(F.struct(*sorted(events.columns)), {"ignoreNullFields": "false"}), 256)
        now = events.select(
            "stream_name", "stream_sequence", F.when(~placed, row).alias("unplaced"), *SHOWN[:-1], context_keys().alias("context_keys"),
            event_ids().alias("ids"),
        ).checkpoint()  # sorting reads its rows twice, and there are two sorted sets
        entries = now.select(F.explode("ids").alias("id"), *POSITION, *SHOWN, F.lit(False).alias("ended"))
        self.entries.append(self.entries.batches, batch_id, entries.unionByName(self._lost(batch_id, now), allowMissingColumns=True))
        self.held.append(self.held.batches, batch_id, now.where(placed))
        if len(self.held.waiting()) >= self.fold_every:
            self.entries.fold(~F.col("ended"))
            self.held.fold(F.lit(True))
        return True

    def _lost(self, batch_id: int, now: DataFrame) -> DataFrame:
        """Entries that end the ids which earlier events had at the positions of ``now`` and the new ones lack."""
        first, last = now.agg(F.min("stream_sequence"), F.max("stream_sequence")).first()
        earlier = self.held.read(F.col("stream_sequence").between(F.lit(first), F.lit(last)), before=batch_id).withColumnRenamed("ids", "had")
        both = earlier.join(now.select(*POSITION[:2], "ids"), POSITION[:2])
        return both.select(F.explode(F.array_except("had", "ids")).alias("id"), *POSITION[:2], F.lit(True).alias("ended"))

    def find(self, field: str, value: str, limit: int = 50) -> DataFrame:
        """Events sharing one id, oldest first, as ``operators.lookup.lineage`` finds them in the whole table."""
        check_lookup(field, limit)
        found = self.entries.read(F.col("id") == F.lit(f"{field}={value}")).where(~F.col("ended"))
        return oldest(found.select("stream_name", "stream_sequence", *SHOWN), lineage_order(), limit)
