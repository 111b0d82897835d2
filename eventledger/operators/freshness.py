"""Creation time, its source, and ages at receive and store.

A valid ``Nats-Time-Stamp`` header wins, else the broker time, else the time is missing.  Ages and
skew are integer microseconds clamped at zero, so reports sum them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.text import strip_ws
from eventledger.operators.envelope import header

TIME_HEADER = "Nats-Time-Stamp"
_ISO = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?"
    "([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 date-time text to a timestamp; a value without offset is UTC; invalid gives null."""
    t = strip_ws(text)
    has_offset = t.rlike("([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$")
    norm = F.regexp_replace(F.regexp_replace(t, "[Zz]$", "+00:00"), ",", ".")
    norm = F.when(has_offset, norm).otherwise(F.concat(norm, F.lit("+00:00")))
    norm = F.regexp_replace(norm, "([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    norm = F.regexp_replace(norm, "([+-][0-9]{2})$", "$1:00")
    return F.when(t.rlike(_ISO), F.try_to_timestamp(F.regexp_replace(norm, "[Tt]", "T")))


def _clamped_diff(later: Column, earlier: Column) -> Column:
    return F.when(
        later.isNotNull() & earlier.isNotNull(),
        F.greatest(F.lit(0).cast("long"), F.unix_micros(later) - F.unix_micros(earlier)),
    )


def with_freshness(env: DataFrame, stored_at: Column | None = None) -> DataFrame:
    """Adds ``created_at``, ``created_source``, ``header_malformed``, ``age_at_receive_us``,
    ``age_at_store_us`` and ``clock_skew_us``.  ``stored_at`` defaults to the receive time."""
    hdr = header(TIME_HEADER)
    parsed = parse_iso_time(hdr)
    stored = F.col("received_at") if stored_at is None else stored_at
    created = F.coalesce(parsed, F.col("timestamp"))
    return (
        env.withColumn("_hdr_time", parsed)
        .withColumn("created_at", F.coalesce(F.col("_hdr_time"), F.col("timestamp")))
        .withColumn(
            "created_source",
            F.when(F.col("_hdr_time").isNotNull(), F.lit("header"))
            .when(F.col("timestamp").isNotNull(), F.lit("broker_timestamp"))
            .otherwise(F.lit("missing")),
        )
        .withColumn(
            "header_malformed",
            hdr.isNotNull() & (strip_ws(hdr) != F.lit("")) & F.col("_hdr_time").isNull(),
        )
        .withColumn("age_at_receive_us", _clamped_diff(F.col("received_at"), F.col("created_at")))
        .withColumn("age_at_store_us", _clamped_diff(stored, F.col("created_at")))
        .withColumn("clock_skew_us", _clamped_diff(F.col("created_at"), F.col("received_at")))
        .drop("_hdr_time")
    )
