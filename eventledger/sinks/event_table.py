"""The event table: an existing table, adopted once, plus one small set of changes per batch.

A batch writes only what it brings: whole rows, or some columns of rows that the table holds.  Its cost follows the
batch and not the table.  Readers put the newest changes of each stream position over the base, which is not aggregated
again.  ``compact`` folds the changes into a new base; after ``compact_every`` batches a write does so by itself.
Every write is committed by a marker with its batch id: a repeated batch changes nothing, and a reader sees a batch
whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.operators.merge import compact_event_table, last_per_key
from eventledger.sinks.lineage_index import LineageIndex
from eventledger.sinks.table import AppendTable
from eventledger.sources.tables import EVENT_COLUMNS, STORED_EVENTS

KEYS = ["stream_name", "stream_sequence"]
VALUES = [c for c in EVENT_COLUMNS if c not in KEYS]
COLUMNS = "columns"  # kind of the batches that hold rows with some columns only
_CHANGES = T.StructType([
    *STORED_EVENTS.fields,
    T.StructField("arrival", T.LongType()),
    T.StructField("updates", T.ArrayType(T.StringType())),  # the columns that the row changes; null: it is a whole row
    T.StructField("outcome", T.StringType()),
])


class EventTable:
    """Event rows under ``root``, keyed by stream position, on top of the rows of ``base`` (none by default).

    With an ``index``, every write also enters its events there.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None, compact_every: int = 100, index: LineageIndex | None = None):
        self.base = base
        self.index = index
        self.empty = spark.createDataFrame([], STORED_EVENTS)
        self.adopted = AppendTable(spark, f"{root}/adopted")
        self.changes = AppendTable(spark, f"{root}/changes")
        self.compacted = AppendTable(spark, f"{root}/compacted")
        self.compact_every = compact_every

    def apply_batch(self, batch_id: int, rows: DataFrame) -> bool:
        """Store the last arrival of each position in ``rows``; False when the batch was applied before."""
        if self.changes.has(batch_id):
            self._index(batch_id)
            return False
        return self._store(batch_id, last_per_key(rows, KEYS, ["arrival"], [*EVENT_COLUMNS, "arrival"]))

    def apply_columns(self, batch_id: int, rows: DataFrame, update: list[str]) -> bool:
        """Store what ``rows``, which may lack columns, change in ``update``; other columns keep their first values.

        A position that the table lacks is added with the values of its first arrival, in ``update`` of its last; with
        an empty ``update`` that is all.  Rows that change nothing are not written.  ``outcome_of`` tells what a batch
        did.  False when the batch was applied before.
        """
        if self.changes.has(batch_id):
            self._index(batch_id)
            return False
        if bad := [c for c in update if c in KEYS]:
            raise ValueError(f"key columns cannot be updated: {bad}")
        self._adopt()
        given = [c for c in VALUES if c in rows.columns]
        rest = [c for c in given if c not in update]
        positioned = rows.where(F.col("stream_name").isNotNull() & F.col("stream_sequence").isNotNull())
        incoming = positioned.groupBy(*KEYS).agg(
            F.min_by(F.struct("arrival", *rest), "arrival").alias("_first"), F.max_by(F.struct("arrival", *update), "arrival").alias("_last")
        )
        held = self.read().select(*KEYS, F.struct(F.lit(True).alias("_held"), *update).alias("_now"))
        found = incoming.join(held, KEYS, "left")
        new = F.col("_now").isNull()
        changed = F.lit(False)
        for c in update:
            changed |= ~F.col(f"_now.{c}").eqNullSafe(F.col(f"_last.{c}"))
        made = found.where(new | changed).select(
            *KEYS,
            F.col("_last.arrival").alias("arrival"),
            *[F.when(new, F.col(f"_first.{c}")).alias(c) for c in rest],
            *[F.col(f"_last.{c}").alias(c) for c in update],
            F.when(~new, F.array(*map(F.lit, update)).cast("array<string>")).alias("updates"),
            F.when(new, F.lit("inserted")).otherwise(F.lit("updated")).alias("outcome"),
        )
        return self._store(batch_id, made, COLUMNS)

    def outcome_of(self, batch_id: int) -> DataFrame:
        """``inserted`` or ``updated`` for every position that ``apply_columns`` changed in one batch."""
        return self.changes.read(_CHANGES, only=[batch_id]).select(*KEYS, "outcome")

    def next_batch(self) -> int:
        """A batch id that was not used yet."""
        return max(self.changes.batches(), default=-1) + 1

    def _store(self, batch_id: int, rows: DataFrame, kind: str = "") -> bool:
        self._adopt()
        stored = self.changes.append_batch(batch_id, rows, kind)
        self._index(batch_id)
        if len(self._newer()) >= self.compact_every:
            self.compact()
        return stored

    def _adopt(self) -> None:
        if self.base is not None and not self.adopted.batches():
            self.adopted.append_batch(0, compact_event_table(self.base))
        if self.index and self.adopted.batches() and not self.index.has(0):
            self.index.apply_batch(0, self.adopted.read(STORED_EVENTS).select(*EVENT_COLUMNS))

    def _index(self, batch_id: int) -> None:
        """Enter a stored batch in the index, where the adopted base is batch 0; a repeated run makes up for a missed one."""
        if self.index is None or self.index.has(batch_id + 1):
            return
        rows = self.changes.read(_CHANGES, only=[batch_id])
        if self.changes.kinds([batch_id])[batch_id] == COLUMNS:  # the other columns are in the table
            rows = self.read().join(rows.select(*KEYS), KEYS, "left_semi")
        self.index.apply_batch(batch_id + 1, rows.select(*EVENT_COLUMNS))

    def _newer(self) -> list[int]:
        folded = max(self.compacted.batches(), default=-1)
        return [b for b in self.changes.batches() if b > folded]

    def _base(self) -> DataFrame:
        folded = self.compacted.batches()
        if folded:
            return self.compacted.read(STORED_EVENTS, only=[max(folded)]).select(*EVENT_COLUMNS)
        if self.adopted.batches():
            return self.adopted.read(STORED_EVENTS).select(*EVENT_COLUMNS)
        return self.empty if self.base is None else compact_event_table(self.base)

    def read(self) -> DataFrame:
        """One row per stream position; rows without a position are kept as they are, once each."""
        base, newer = self._base(), self._newer()
        if not newer:
            return base
        whole = self.changes.read(_CHANGES, only=newer).where(F.col("updates").isNull())
        whole = last_per_key(whole, KEYS, ["batch_id", "arrival"], [*EVENT_COLUMNS, "batch_id"])
        some = [b for b, kind in self.changes.kinds(newer).items() if kind == COLUMNS]
        rows = base.join(whole.select(*KEYS), KEYS, "left_anti").select(*EVENT_COLUMNS, F.lit(-1).cast("long").alias("batch_id")).unionByName(whole)
        return (self._over(rows, some) if some else rows).select(*EVENT_COLUMNS)

    def _over(self, rows: DataFrame, batches: list[int]) -> DataFrame:
        """``rows`` with the columns that later batches changed; ``batch_id`` tells how new a whole row is."""
        changed = self.changes.read(_CHANGES, only=batches).where(F.col("updates").isNotNull())
        newest = changed.groupBy(*KEYS).agg(
            *[F.max_by(F.struct("batch_id", c), F.when(F.array_contains("updates", c), F.col("batch_id"))).alias(f"_{c}") for c in VALUES]
        )
        later = {c: F.coalesce(F.col(f"_{c}.batch_id") > F.col("batch_id"), F.lit(False)) for c in VALUES}
        return rows.join(newest, KEYS, "left").select(*KEYS, *[F.when(later[c], F.col(f"_{c}.{c}")).otherwise(F.col(c)).alias(c) for c in VALUES])

    def compact(self) -> None:
        """Write the table as it reads now as the new base."""
        batches = self.changes.batches()
        if batches:
            self.compacted.append_batch(max(batches), self.read())
