"""Raw broker deliveries to envelopes, and payload presence.

``normalize_messages`` is one narrow projection: it cleans the header entries once, builds the header
map, resolves the message id, nulls negative counters and derives the redelivery flag.  All later
stages look headers up in ``header_entries`` (the cleaned, ordered entries) with case-blind matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions import headers as H
from eventledger.functions.text import strip_ws

MESSAGE_ID_HEADERS = ("Nats-Msg-Id", "Nats-Message-Id", "message-id")
SIZE_HEADER = "Nats-Msg-Size"


def _nonneg(c: Column) -> Column:
    return F.when(c >= 0, c)


def _header_columns(raw: Column) -> Column:
    """``struct<header_entries, header_index, message_id>`` in an array of one.

    Each step takes the one before as a lambda variable, so that nothing is computed twice.
    """
    names = F.array(*[F.lit(n.lower()) for n in MESSAGE_ID_HEADERS])

    def first_id(index: Column) -> Column:
        return F.get(F.filter(F.transform(names, lambda n: F.try_element_at(index, n)), lambda v: F.length(v) > 0), 0)

    entries = F.transform(F.array(H.normalize_entries(raw)), H.collapse_entries)
    indexed = F.transform(entries, lambda e: F.struct(e.alias("header_entries"), H.index_entries(e).alias("header_index")))
    return F.transform(indexed, lambda h: F.struct(
        h["header_entries"].alias("header_entries"), h["header_index"].alias("header_index"), first_id(h["header_index"]).alias("message_id")
    ))


def normalize_messages(raw: DataFrame) -> DataFrame:
    """Envelope columns from raw deliveries; one row per input row, redeliveries kept.

    Adds ``header_entries`` (clean ordered entries), ``header_index`` (lower-cased name to value),
    ``headers`` (map), ``raw_headers`` (entries as delivered, for dead letters), ``message_id`` and
    ``redelivered``; ``data`` null becomes empty bytes; negative sequences and pending become null.
    """
    cols = set(raw.columns)
    raw_h = F.col("headers") if "headers" in cols else F.lit(None).cast("array<struct<key:string,value:string>>")
    # A filter on a projected column is pushed below the projection with the column's whole expression copied in; one on
    # a generator's output stays above it.  Headers are thus read once per message, and filters on raw columns still reach the scan.
    df = raw.select("*", F.inline(_header_columns(raw_h)))
    out = [c for c in raw.columns if c not in ("data", "headers", "stream_sequence", "consumer_sequence", "pending")]
    select = [F.col(c) for c in out]
    select += [
        F.coalesce(F.col("data"), F.lit(b"").cast("binary")).alias("data") if "data" in cols else F.lit(b"").cast("binary").alias("data"),
        F.col("header_entries"),
        F.col("header_index"),
        raw_h.alias("raw_headers"),
        H.to_map(F.col("header_entries")).alias("headers"),
        F.col("message_id"),
    ]
    for c in ("stream_sequence", "consumer_sequence", "pending"):
        if c in cols:
            select.append(_nonneg(F.col(c)).alias(c))
    if "num_delivered" in cols:
        nd = F.col("num_delivered")
        select.append(F.when(nd > 1, True).when(nd == 1, False).alias("redelivered"))
    return df.select(*select)


def header(name: str) -> Column:
    """Case-blind lookup of one header in a normalized envelope."""
    return H.lookup_index(F.col("header_index"), name)


def with_payload_presence(env: DataFrame) -> DataFrame:
    """Tell an empty body from one withheld by headers-only delivery; record original size.

    Adds ``size_header``, ``size_header_malformed``, ``payload_present``, ``payload_omitted``,
    ``omitted_reason``, ``original_size_bytes`` and ``delivered_size_bytes``.
    """
    size_header = header(SIZE_HEADER)
    trimmed = strip_ws(size_header)
    parsed = F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("long"))
    valid = parsed.isNotNull() & (parsed >= 0)
    body_len = F.octet_length(F.col("data")).cast("long")
    return (
        env.withColumn("size_header", size_header)
        .withColumn("_size_valid", F.coalesce(valid, F.lit(False)))
        .withColumn("size_header_malformed", F.col("size_header").isNotNull() & ~F.col("_size_valid"))
        .withColumn("delivered_size_bytes", body_len)
        .withColumn("payload_present", body_len > 0)
        .withColumn("payload_omitted", (body_len == 0) & F.col("_size_valid"))
        .withColumn("omitted_reason", F.when(F.col("payload_omitted"), F.lit("headers_only")))
        .withColumn(
            "original_size_bytes",
            F.when(F.col("_size_valid"), parsed).otherwise(body_len),
        )
        .drop("_size_valid")
    )


def presence_struct() -> Column:
    """The payload presence columns as the struct stored in dead letters."""
    return F.struct(
        F.col("payload_present").alias("present"),
        F.col("payload_omitted").alias("omitted"),
        F.col("omitted_reason").alias("omitted_reason"),
        F.col("original_size_bytes").alias("original_size_bytes"),
        F.col("delivered_size_bytes").alias("delivered_size_bytes"),
        F.col("size_header").alias("size_header"),
        F.col("size_header_malformed").alias("size_header_malformed"),
    )
