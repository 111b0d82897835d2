"""Reading the raw message log with its declared schema, in batches or as a stream.

Rows missing a required field (``arrival``, ``subject``, ``received_at``) are quarantined, not dropped
silently; a null body becomes empty bytes and null headers an empty list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.sources.tables import BROKER_MESSAGES

REQUIRED = ("arrival", "subject", "received_at")


def conform(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conforming rows, quarantined rows with a ``quarantine_reason``)."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c}_missing")) for c in REQUIRED]
    tagged = raw.withColumn("quarantine_reason", F.coalesce(*missing))
    good = tagged.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    good = good.withColumn("data", F.coalesce(F.col("data"), F.lit(b"").cast("binary"))).withColumn(
        "headers", F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:string>>"))
    )
    bad = tagged.filter(F.col("quarantine_reason").isNotNull())
    return good, bad


def read_messages(spark: SparkSession, path: str, streaming: bool = False, rows_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The log at ``path`` (declared schema, no inference), split into conforming and quarantined rows.

    As a stream the log is read in arrival order, at most ``rows_per_batch`` positions per batch; a
    partial last batch is processed at once.
    """
    if streaming:
        from eventledger.sources.ordered import read_log_stream

        raw = read_log_stream(spark, path, BROKER_MESSAGES, "arrival", rows_per_batch)
    else:
        raw = spark.read.schema(BROKER_MESSAGES).parquet(path)
    return conform(raw)
