"""The ingest stages in order, as one lazy plan over a batch (or micro-batch) of raw deliveries.

normalize -> metadata -> presence and keys -> context -> signatures -> encryption -> size -> content -> verdict, then
payload normalization, freshness, security labels, audit snapshot and custody hashes.  Optional user
stages run on the normalized envelopes (``before_gates``) or on accepted rows (``after_gates``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.udfs import message_checks
from eventledger.operators.context import CONTEXT_HEADER, SECURITY_LABELS_HEADER, with_context, with_security_labels
from eventledger.operators.custody import CustodyOptions, with_custody
from eventledger.operators.envelope import header, normalize_messages, with_payload_presence
from eventledger.operators.freshness import with_freshness
from eventledger.operators.gates import (
    ContentPolicy,
    SignaturePolicy,
    SizeLimits,
    apply_content_policy,
    apply_record_limits,
    apply_size_policy,
    verify_signatures,
    with_gate_verdict,
)
from eventledger.operators.keys import with_idempotency_key
from eventledger.operators.metadata import MetadataPolicy, with_message_metadata
from eventledger.operators.payload import with_normalized_payload
from eventledger.operators.protect import EncryptionPolicy, with_sealed_bodies
from eventledger.operators.snapshot import with_metadata_snapshot

Stage = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IngestConfig:
    metadata: MetadataPolicy
    signatures: SignaturePolicy
    size: SizeLimits
    content: ContentPolicy
    custody: CustodyOptions = CustodyOptions()
    encryption: EncryptionPolicy | None = None  # None: bodies stay as they are
    payload_mode: str = "json_or_envelope"
    store_delay_seconds: int = 0
    before_gates: tuple[Stage, ...] = field(default=())
    after_gates: tuple[Stage, ...] = field(default=())

    def stored_at(self) -> Column:
        """When a row counts as stored."""
        return F.col("received_at") + F.expr(f"INTERVAL {int(self.store_delay_seconds)} SECONDS")


def prepare(raw: DataFrame, keyring: DataFrame, cfg: IngestConfig, envelopes: bool = False) -> DataFrame:
    """Every stage's columns on every row; ``stage``/``reason`` are null for accepted rows."""
    env = raw if envelopes else normalize_messages(raw)
    for st in cfg.before_gates:
        env = st(env)
    df = with_message_metadata(env, cfg.metadata)
    df = with_idempotency_key(with_payload_presence(df))
    # one Python pass computes the payload, context and security-label checks together
    df = df.withColumn("_checks", message_checks(header(CONTEXT_HEADER), header(SECURITY_LABELS_HEADER), F.col("data")))
    df = with_context(df, checked=F.col("_checks.context"))
    df = verify_signatures(df, keyring, cfg.signatures)
    payload, unsealed = F.col("_checks.payload"), F.lit(None).cast("string")
    if cfg.encryption:  # before anything that is stored is derived from the body
        df = with_sealed_bodies(df, keyring, cfg.encryption)
        sealed = F.struct(F.lit("json").alias("format"), F.col("sealed").alias("value_json"))
        payload, unsealed = F.when(F.col("sealed").isNotNull(), sealed).when(F.col("encryption_reason").isNull(), payload), F.col("encryption_reason")
    df = apply_size_policy(df, cfg.size)
    df = apply_content_policy(df, cfg.content)
    df = with_gate_verdict(df)
    df = df.withColumn("reason", F.when(F.col("stage").isNull(), unsealed).otherwise(F.col("reason")))
    df = df.withColumn("stage", F.when(F.col("stage").isNull() & unsealed.isNotNull(), F.lit("encryption")).otherwise(F.col("stage")))
    df = with_normalized_payload(df, cfg.payload_mode, checked=payload)
    df = df.withColumn("stage", F.when(F.col("stage").isNull() & F.col("payload_reason").isNotNull(), F.lit("payload")).otherwise(F.col("stage")))
    df = df.withColumn("reason", F.when(F.col("reason").isNull() & F.col("payload_reason").isNotNull(), F.col("payload_reason")).otherwise(F.col("reason")))
    stored = cfg.stored_at()
    df = with_freshness(df, stored)
    df = with_security_labels(df, checked=F.col("_checks.security"))
    df = with_metadata_snapshot(df, stored).drop("_checks", "sealed", "encryption_reason")
    df = with_custody(apply_record_limits(df, cfg.size), cfg.custody)
    for st in cfg.after_gates:
        df = st(df)
    return df
