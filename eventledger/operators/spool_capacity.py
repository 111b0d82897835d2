"""The room that a spool needs to hold everything that arrives during the worst outage of a given length.

The content of a window is the difference of two running totals.  A spool's history is cut into blocks of an hour; totals
run over the blocks of a spool and over the times within a block, so no task holds all records of a busy spool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def first_offers(offers: DataFrame) -> DataFrame:
    """Each record of a spool once: when it was first offered, and its size then."""
    first = offers.groupBy("spool_name", "idempotency_key_sha256").agg(F.min(F.struct("offered_at", "offer_id", "record_bytes")).alias("_first"))
    return first.select("spool_name", "_first.offered_at", "_first.record_bytes")


def needed_room(records: DataFrame, hours: int) -> DataFrame:
    """Per spool the most records and the most bytes of any ``hours`` from a record's time on, its end excluded, and the
    earliest start of a window with the most bytes."""
    points = records.groupBy("spool_name", F.unix_micros("offered_at").alias("at")).agg(
        F.count("*").alias("records"), F.coalesce(F.sum("record_bytes"), F.lit(0)).alias("bytes")
    )
    # every time asks for the totals before it and before the end of its window
    begin = F.struct(F.col("at").alias("time"), F.lit(-1).alias("sign"), F.col("records").alias("r"), F.col("bytes").alias("b"))
    end = F.struct((F.col("at") + F.lit(hours * HOUR_US)).alias("time"), F.lit(1).alias("sign"), F.lit(0).cast("long").alias("r"), F.lit(0).cast("long").alias("b"))
    asked = points.select("spool_name", F.col("at").alias("start"), F.explode(F.array(begin, end)).alias("_p")).select("spool_name", "start", "_p.*")
    asked = asked.withColumn("block", F.floor(F.col("time") / HOUR_US))
    before = Window.partitionBy("spool_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = asked.groupBy("spool_name", "block").agg(F.sum("r").alias("_r"), F.sum("b").alias("_b"))
    blocks = blocks.select("spool_name", "block", F.sum("_r").over(before).alias("_r"), F.sum("_b").over(before).alias("_b"))
    within = Window.partitionBy("spool_name", "block").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    totals = asked.withColumns({"r": F.sum("r").over(within), "b": F.sum("b").over(within)}).join(blocks, ["spool_name", "block"])

    def held(inside: str, earlier: str) -> Column:
        return F.sum(F.col("sign") * (F.coalesce(inside, F.lit(0)) + F.coalesce(earlier, F.lit(0))))

    windows = totals.groupBy("spool_name", "start").agg(held("r", "_r").alias("records"), held("b", "_b").alias("bytes"))
    return windows.groupBy("spool_name").agg(
        F.max("records").alias("needed_records"),
        F.max("bytes").alias("needed_bytes"),
        F.timestamp_micros(F.max_by("start", F.struct("bytes", -F.col("start")))).alias("worst_start"),
    )
