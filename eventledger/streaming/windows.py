"""Windowed reports over streams that never drop a row as late.

Each micro-batch is aggregated into partial results per window, and the partials are merged into a
keyed summary table (sums add, minima and maxima combine, "last" keeps the latest).  The summary is
exact for any batch sizes and any lateness, and its size grows with the number of windows, not rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.sinks.table import KeyedTable


def window_start(ts: Column, duration: str) -> Column:
    return F.window(ts, duration).start


def merge_partials(keys: list[str], combiners: dict[str, Callable[[str], Column]]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A ``KeyedTable`` combine function: union current and incoming partials, then combine per key."""

    def combine(current: DataFrame, incoming: DataFrame) -> DataFrame:
        both = current.unionByName(incoming.select(*current.columns))
        return both.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in combiners.items()])

    return combine


def SUM(c: str) -> Column:
    return F.sum(c)


def MIN(c: str) -> Column:
    return F.min(c)


def MAX(c: str) -> Column:
    return F.max(c)


class WindowedSummary:
    """Applies per-batch partial aggregates to a keyed summary table, idempotently per batch id."""

    def __init__(self, table: KeyedTable, partials: Callable[[DataFrame], DataFrame], combiners: dict[str, Callable[[str], Column]]):
        self.table = table
        self.partials = partials
        self.combine = merge_partials(table.keys, combiners)

    def run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # the small partial sums are kept, as the merge reads them more than once
        self.table.merge_batch(int(batch_id), self.partials(batch).checkpoint(), self.combine)
