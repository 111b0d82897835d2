"""Scopes, bounded replays, lane ordering, drain order and redacted inspection.

Orderings that return a prefix use ``orderBy().limit()`` (a distributed top-k); any window that
follows sees only that bounded prefix.  Per-batch orderings partition by the batch id once, so both
windows of the lane order share one exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.subjects import subject_matches_any
from eventledger.functions.text import CONTROL_PATTERN

# ---------------------------------------------------------------- scope and replay


def select_scope(df: DataFrame, subjects: list[str] | None = None, start: str = "all", start_sequence: int | None = None, headers_only: bool = False) -> DataFrame:
    """Rows a consumer with this scope would receive.

    ``start``: ``all``; ``new`` (``stream_sequence > start_sequence``); ``last`` (the latest position
    of each stream); ``last_per_subject`` (the latest position of each subject, first delivery of it).
    ``headers_only`` drops the body and keeps ``size_bytes``.
    """
    if subjects:
        df = df.filter(subject_matches_any(F.col("subject"), subjects))
    if start == "new":
        df = df.filter(F.col("stream_sequence") > F.lit(start_sequence or 0))
    elif start in ("last", "last_per_subject"):
        key = "stream" if start == "last" else "subject"
        seq = df.filter(F.col("stream_sequence").isNotNull())
        best = seq.groupBy(key).agg(
            F.max_by(F.col("arrival"), F.struct(F.col("stream_sequence"), -F.col("arrival"))).alias("_arrival")
        )
        df = seq.join(best, (seq[key].eqNullSafe(best[key])) & (seq["arrival"] == best["_arrival"]), "left_semi")
    elif start != "all":
        raise ValueError(f"unknown start {start!r}")
    if headers_only:
        df = df.withColumn("size_bytes", F.octet_length("data").cast("long")).drop("data")
    return df


def replay_selection(df: DataFrame, subjects: list[str], start_time: str | None = None, start_sequence: int | None = None, max_messages: int = 500) -> tuple[DataFrame, DataFrame]:
    """Candidate positions of a bounded backfill, and the selected first ``max_messages`` of them.

    Exactly one start boundary is accepted.  Positions are ordered by sequence, then stream.
    """
    if (start_time is None) == (start_sequence is None):
        raise ValueError("give exactly one of start_time or start_sequence")
    m = df.filter(subject_matches_any(F.col("subject"), subjects) & F.col("stream_sequence").isNotNull())
    if start_time is not None:
        m = m.filter(F.col("timestamp") >= F.to_timestamp(F.lit(start_time)))
    else:
        m = m.filter(F.col("stream_sequence") >= F.lit(start_sequence))
    candidates = m.groupBy("stream", "stream_sequence").agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    selected = candidates.orderBy(F.col("stream_sequence"), F.col("stream").asc_nulls_last()).limit(max_messages)
    return candidates, selected


def replay_dry_run(candidates: DataFrame, selected: DataFrame) -> DataFrame:
    """One row of counts and boundaries; nothing is written."""
    c = candidates.agg(F.count(F.lit(1)).alias("matched")).withColumn("_k", F.lit(1))
    s = selected.agg(
        F.count(F.lit(1)).alias("selected"),
        F.min("stream_sequence").alias("first_sequence"),
        F.max("stream_sequence").alias("last_sequence"),
        F.min("first_ts").alias("first_time"),
        F.max("last_ts").alias("last_time"),
    ).withColumn("_k", F.lit(1))
    return c.join(s, "_k").drop("_k")


# ---------------------------------------------------------------- lanes


@dataclass(frozen=True)
class Lane:
    name: str
    priorities: tuple[str, ...]
    weight: int


@dataclass(frozen=True)
class LanePolicy:
    lanes: tuple[Lane, ...]
    default_lane: str
    reject_unknown: bool = False
    max_priority_chars: int = 64


def weighted_fair_order(df: DataFrame, policy: LanePolicy, within: str = "batch_id") -> DataFrame:
    """Adds ``lane`` and ``position``: weighted round-robin over lanes, FIFO by ``arrival`` in a lane."""
    p = F.lower(F.col("priority"))
    bad = (F.length("priority") > policy.max_priority_chars) | F.col("priority").rlike(CONTROL_PATTERN)
    lane = None
    idx = None
    weight = None
    for i, ln in enumerate(policy.lanes):
        cond = p.isin([x.lower() for x in ln.priorities])
        lane = F.when(cond, F.lit(ln.name)) if lane is None else lane.when(cond, F.lit(ln.name))
    unknown = F.col("priority").isNotNull() & ~p.isin([x.lower() for ln in policy.lanes for x in ln.priorities])
    lane = lane.otherwise(F.lit(policy.default_lane))
    rejected = F.coalesce(bad, F.lit(False)) | (F.lit(policy.reject_unknown) & unknown)
    lane = F.when(~rejected, lane)
    for i, ln in enumerate(policy.lanes):
        idx = F.when(lane == ln.name, F.lit(i)) if idx is None else idx.when(lane == ln.name, F.lit(i))
        weight = F.when(lane == ln.name, F.lit(ln.weight)) if weight is None else weight.when(lane == ln.name, F.lit(ln.weight))
    # No filter on the derived lane: a filter would be pushed below the projections and repeat the
    # whole priority expression.  Rejected rows take part in the windows and are blanked afterwards.
    df = df.withColumn("lane", lane).withColumn("_lane_idx", idx).withColumn("_weight", weight).repartition(within)
    r = F.row_number().over(Window.partitionBy(within, "lane").orderBy("arrival")) - 1
    df = df.withColumn("_r", r)
    rank_order = [F.col("lane").isNull(), F.floor(F.col("_r") / F.col("_weight")), F.col("_lane_idx"), F.col("_r")]
    pos = (F.row_number().over(Window.partitionBy(within).orderBy(*rank_order)) - 1).cast("int")
    return df.withColumn("position", F.when(F.col("lane").isNotNull(), pos)).drop("_lane_idx", "_weight", "_r")


# ---------------------------------------------------------------- drain order

PRIORITY_RANKS = (
    # drain rank of each priority (lower drains first); unknown or missing priorities rank 6
    ("flash", 0), ("immediate", 1), ("urgent", 2), ("high", 3),
    ("routine", 5), ("normal", 5), ("medium", 5),
    ("low", 7), ("deferred", 9),
)
UNKNOWN_RANK = 6


def priority_rank(priority: Column) -> Column:
    p = F.lower(priority)
    chain = None
    for name, rank in PRIORITY_RANKS:
        chain = F.when(p == name, F.lit(rank)) if chain is None else chain.when(p == name, F.lit(rank))
    return chain.otherwise(F.lit(UNKNOWN_RANK)).cast("int")


def drain_order(spool: DataFrame, ordering: str = "priority", max_records: int = 1000) -> DataFrame:
    """The next spool records to replay, with ``position`` from 1."""
    if ordering == "priority":
        order = [F.col("priority_rank"), F.col("spooled_at_epoch_ns"), F.col("idempotency_key_sha256"), F.col("record_name")]
    elif ordering == "fifo":
        order = [F.col("spooled_at_epoch_ns"), F.col("record_name")]
    else:
        raise ValueError("ordering must be priority or fifo")
    top = spool.orderBy(*order).limit(max_records)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- inspection and redaction

# Header-name fragments whose values are masked (compared with the lower-cased name).
SENSITIVE_NAME_PARTS = ("authorization", "cookie", "credential", "jwt", "nkey", "password", "secret", "token")
REDACTED = "[REDACTED]"


def _sensitive(name: Column) -> Column:
    low = F.lower(name)
    cond = F.lit(False)
    for part in SENSITIVE_NAME_PARTS:
        cond = cond | low.contains(part)
    return cond


def _json_has_sensitive_key(text: Column) -> Column:
    """True when a key at any depth holds a sensitive word, however its characters are escaped."""
    parts, plain = "|".join(SENSITIVE_NAME_PARTS), r'(?:[^"\\]|\\.)*'
    decoded = F.coalesce(F.to_json(F.try_parse_json(text)), text)  # rewritten without needless escapes
    return F.coalesce(decoded.rlike(f'(?is)"{plain}({parts}){plain}"\\s*:'), F.lit(False))


def redact_entries(entries: Column, context_header: str | None = None) -> Column:
    """Entries with sensitive values masked; ``context_header`` names one that is judged by its JSON keys, too."""
    in_context = (lambda e: (F.lower(e["key"]) == context_header.lower()) & _json_has_sensitive_key(e["value"])) if context_header else lambda e: F.lit(False)
    return F.transform(
        entries,
        lambda e: F.struct(
            e["key"].alias("key"),
            F.when(
                _sensitive(e["key"]) | in_context(e),
                F.lit(REDACTED),
            ).otherwise(e["value"]).alias("value"),
        ),
    )


def redact_messages(env: DataFrame) -> DataFrame:
    """Whole-table masking: sensitive header values replaced, body replaced by size and hash."""
    return env.select(
        "arrival", "subject",
        F.map_from_entries(redact_entries(F.col("header_entries"), "X-Context")).alias("headers"),
        F.octet_length("data").cast("long").alias("payload_size"),
        F.sha2("data", 256).alias("payload_sha256"),
    )


def cut_utf8(value: Column, max_bytes: int) -> Column:
    """Longest prefix of ``value`` of at most ``max_bytes`` UTF-8 bytes that does not split a character."""
    n = F.least(F.length(value), F.lit(max_bytes))
    best = F.aggregate(
        F.sequence(F.lit(0), n),
        F.lit(0),
        lambda acc, i: F.when(F.octet_length(F.substring(value, 1, i)) <= max_bytes, i).otherwise(acc),
    )
    return F.when(F.octet_length(value) <= max_bytes, value).otherwise(F.substr(value, F.lit(1), best))


def inspect_messages(env: DataFrame, stream: str, max_messages: int = 10, max_bytes: int = 1_048_576,
                     max_headers: int = 32, max_value_bytes: int = 256) -> DataFrame:
    """A redacted prefix of one stream in sequence order, stopping before the byte budget is passed."""
    order = [F.col("stream_sequence").asc_nulls_last(), F.col("arrival")]
    top = env.filter(F.col("stream") == F.lit(stream)).orderBy(*order).limit(max_messages)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = top.withColumn("payload_size", F.octet_length("data").cast("long")).withColumn("_used", F.sum("payload_size").over(w))
    kept = sized.filter(F.col("_used") <= max_bytes)
    hdrs = F.slice(F.array_sort(redact_entries(F.col("header_entries"))), 1, max_headers)
    hdrs = F.transform(hdrs, lambda e: F.struct(e["key"].alias("key"), cut_utf8(e["value"], max_value_bytes).alias("value")))
    return kept.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "arrival", "subject", "stream_sequence", "message_id", hdrs.alias("headers"),
        "payload_size", F.sha2("data", 256).alias("payload_sha256"),
    )


def global_position(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Adds ``position`` (1, 2, ... in ``order``) without pulling all rows into one task.

    Rows are range-partitioned on the order, numbered within each partition, and shifted by the row
    counts of the earlier partitions (one small table of per-partition counts).
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # stored once: the ranges are drawn from a sample, and both uses below must see the same ones
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # at most ``n`` rows: one per partition
    return local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid").withColumn(
        "position", (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_pid", "_local", "_offset")
