"""Gate jobs: signatures, size and content policies, the dead-letter split and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.gates import apply_content_policy, apply_size_policy, dead_letter_records, verify_signatures
from eventledger.plans import settings
from eventledger.plans.common import envelopes, gated, table, with_metadata
from eventledger.session import scratch_path
from eventledger.sinks.table import AppendTable


def signature_verification(spark: SparkSession, base: str) -> DataFrame:
    """HMAC signatures of payment messages checked against the keyring; first failure reason."""
    df = verify_signatures(envelopes(spark, base), table(spark, base, "keyring"), settings.SIGNATURE_POLICY)
    return df.select("arrival", F.col("signature_reason").isNull().alias("accepted"), F.col("signature_reason").alias("reason"))


def size_policy_gate(spark: SparkSession, base: str) -> DataFrame:
    """Every size limit each message exceeds."""
    df = apply_size_policy(with_metadata(envelopes(spark, base)), settings.SIZE_LIMITS)
    return df.select("arrival", (F.size("size_violations") == 0).alias("accepted"), F.col("size_violations").alias("violations"))


def content_policy_gate(spark: SparkSession, base: str) -> DataFrame:
    """Reasons each message fails the matching content rules."""
    df = apply_content_policy(with_metadata(envelopes(spark, base)), settings.CONTENT_POLICY)
    return df.select("arrival", (F.size("content_reasons") == 0).alias("accepted"), F.col("content_reasons").alias("reasons"))


def dead_letter_split(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Dead-letter records of the rows rejected by the first failing gate; accepted rows are stored apart from them."""
    root = root or scratch_path(spark, "split")
    rows = gated(spark, base).checkpoint()
    accepted = AppendTable(spark, f"{root}/accepted")
    accepted.append_new(rows.filter(F.col("stage").isNull()).drop("header_index"), ["arrival"])
    letters = dead_letter_records(rows.filter(F.col("stage").isNotNull()))
    AppendTable(spark, f"{root}/dead_letters").append_new(letters, ["arrival"])
    return letters.select(
        "arrival", "stage", "reason", "subject", "stream", "stream_sequence", "message_id",
        "idempotency_key", "idempotency_key_unavailable_reason", "payload_present", "payload_omitted",
        "original_size_bytes", "payload_base64",
    )


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Fetched, accepted and dead-lettered counts, with passes and rejections per gate, per stream."""
    from eventledger.operators.reports import delivery_report as report

    return report(gated(spark, base), by=["stream"])
