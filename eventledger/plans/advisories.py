"""Advisory jobs and the causation walk over the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators import advisories as A
from eventledger.operators.context import with_context
from eventledger.operators.lookup import context_string
from eventledger.operators.walk import walk_to_start
from eventledger.plans.common import envelopes, table


def advisory_counts(spark: SparkSession, base: str) -> DataFrame:
    """Broker advisory events sorted into kinds, with filtered rows and parse errors counted."""
    return A.advisory_counts(table(spark, base, "advisories"))


def poison_message_report(spark: SparkSession, base: str) -> DataFrame:
    """Max-delivery and termination advisories tied to the messages they name and their dead letters."""
    msgs = table(spark, base, "broker_messages").select("arrival", "subject", "stream", "stream_sequence")
    dl = table(spark, base, "dead_letters").select("stream", "stream_sequence")
    return A.poison_report(table(spark, base, "advisories"), msgs, dl)


def causes(spark: SparkSession, base: str) -> DataFrame:
    """Each ``message_id`` of the log with the id that its first delivery names as its cause (``parent``, or null)."""
    env = with_context(envelopes(spark, base)).filter(F.col("message_id").isNotNull())
    env = env.withColumn("causation_id", context_string(F.col("context"), "causation_id"))
    return env.groupBy("message_id").agg(F.min_by("causation_id", "arrival").alias("parent"))


def causation_chains(spark: SparkSession, base: str) -> DataFrame:
    """Each message id's root cause and depth, following causation links of valid contexts."""
    walked = walk_to_start(causes(spark, base).select(F.col("message_id").alias("node"), "parent"), missing_parent_kind="root")
    return walked.select(F.col("node").alias("message_id"), F.col("start").alias("root_id"), F.col("distance").alias("depth"))
