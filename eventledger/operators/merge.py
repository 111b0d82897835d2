"""Keyed writes as set operations: insert-ignore, merge (upsert), duplicate resolution, compaction,
and reconciliation.

Order matters (first wins, last wins), so every incoming row carries ``arrival``; per-key winners are
``min_by``/``max_by`` aggregations, which combine map-side before the shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.sources.tables import EVENT_COLUMNS


def first_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """For each key, the row (``cols``) with the smallest ``order`` tuple."""
    rest = [c for c in cols if c not in keys]
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def last_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    rest = [c for c in cols if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: list[str], columns: list[str], order: str = "arrival") -> DataFrame:
    """Target rows as they are, plus the first arrival of each key the target lacks; adds ``source``."""
    firsts = first_per_key(incoming, keys, [order], columns)
    new = firsts.join(target.select(*keys).distinct(), keys, "left_anti")
    kept = first_per_key(target, keys, [c for c in columns if c not in keys], columns)
    return kept.withColumn("source", F.lit("stored")).unionByName(new.select(*columns).withColumn("source", F.lit("incoming")))


def merge_rows(target: DataFrame, incoming: DataFrame, keys: list[str], columns: list[str], update_columns: list[str] | None, order: str = "arrival") -> DataFrame:
    """Upsert ``incoming`` into ``target``; adds ``outcome`` (``inserted``, ``updated`` or ``unchanged``).

    ``update_columns=None`` updates every non-key column, ``[]`` none.  Incoming rows apply in
    ``order``: updated columns take the last arrival's values (null is a valid value), the others keep
    the target's, or the first arrival's for a new key.
    """
    non_keys = [c for c in columns if c not in keys]
    upd = non_keys if update_columns is None else list(update_columns)
    bad = [c for c in upd if c in keys]
    if bad:
        raise ValueError(f"key columns cannot be updated: {bad}")
    keep = [c for c in non_keys if c not in upd]
    agg = incoming.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None), F.col(order)).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in upd]) if upd else F.lit(None), F.col(order)).alias("_last"),
    ).withColumn("_in", F.lit(True))
    # repeated target rows of one key (an append-mode rerun) count once
    t = first_per_key(target.select(*columns), keys, non_keys, columns).withColumn("_t", F.lit(True))
    j = t.join(agg, keys, "full_outer")
    out = [F.col(k) for k in keys]
    changed = F.lit(False)
    for c in non_keys:
        if c in upd:
            v = F.when(F.col("_in").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c))
            changed = changed | (F.col("_t").isNotNull() & F.col("_in").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_last.{c}")))
        else:
            v = F.when(F.col("_t").isNotNull(), F.col(c)).otherwise(F.col(f"_first.{c}"))
        out.append(v.alias(c))
    outcome = (
        F.when(F.col("_t").isNull(), F.lit("inserted"))
        .when(changed, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(*out, outcome.alias("outcome"))


def resolve_duplicates(existing_keys: DataFrame, incoming: DataFrame, key: str = "idempotency_key", policy: str = "skip", order: str = "arrival") -> DataFrame:
    """Label each incoming row ``written``, ``skipped``, ``replaced``, ``conflict`` or ``rejected`` (no key).

    ``skip`` writes a key once (first arrival) unless it already exists; ``replace`` writes the first
    arrival of every key and marks existing ones ``replaced``; ``fail`` marks rows of existing or
    repeated keys ``conflict``.
    """
    ex = existing_keys.select(F.col(key).alias("_ek")).distinct().withColumn("_exists", F.lit(True))
    firsts = incoming.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_first"))
    df = incoming.join(firsts, key, "left").join(ex, incoming[key] == ex["_ek"], "left")
    is_first = F.col(order) == F.col("_first")
    exists = F.col("_exists").isNotNull()
    if policy == "skip":
        outcome = F.when(is_first & ~exists, F.lit("written")).otherwise(F.lit("skipped"))
    elif policy == "replace":
        outcome = F.when(is_first & exists, F.lit("replaced")).when(is_first, F.lit("written")).otherwise(F.lit("skipped"))
    elif policy == "fail":
        outcome = F.when(is_first & ~exists, F.lit("written")).otherwise(F.lit("conflict"))
    else:
        raise ValueError("policy must be skip, replace or fail")
    outcome = F.when(F.col(key).isNull(), F.lit("rejected")).otherwise(outcome)
    return df.withColumn("outcome", outcome).drop("_first", "_ek", "_exists")


def compact_event_table(stored: DataFrame) -> DataFrame:
    """One row per stream position (smallest store time, then smallest snapshot text); unkeyed rows once."""
    keyed = stored.filter(F.col("stream_name").isNotNull() & F.col("stream_sequence").isNotNull())
    unkeyed = stored.filter(F.col("stream_name").isNull() | F.col("stream_sequence").isNull()).dropDuplicates()
    order = ["stored_at_epoch_ns", "metadata_json"] + [c for c in EVENT_COLUMNS if c not in ("stream_name", "stream_sequence", "stored_at_epoch_ns", "metadata_json")]
    firsts = first_per_key(keyed, ["stream_name", "stream_sequence"], order, EVENT_COLUMNS)
    return firsts.select(*EVENT_COLUMNS).unionByName(unkeyed.select(*EVENT_COLUMNS))


def reconcile(expected: DataFrame, delivered: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs only in ``expected`` (``missing``) or only in ``delivered`` (``unexpected``)."""
    e = expected.select(*keys).distinct()
    d = delivered.select(*keys).distinct()
    missing = e.join(d, keys, "left_anti").withColumn("issue", F.lit("missing"))
    unexpected = d.join(e, keys, "left_anti").withColumn("issue", F.lit("unexpected"))
    return missing.unionByName(unexpected)
