"""Gates: signature verification, size policy, content policy, and the dead-letter split.

A gate adds its verdict as columns; it never throws and never drops a row.  ``split_dead_letters`` runs
the gates in order, so a row rejected by one stage carries only that stage's reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.crypto import b64, hmac_sha256, keyring_pads
from eventledger.functions.subjects import subject_matches
from eventledger.functions.text import canonical_json
from eventledger.operators.envelope import header, presence_struct

# ---------------------------------------------------------------- signatures


@dataclass(frozen=True)
class SignatureRule:
    """Messages whose subject matches ``pattern`` must carry a valid signature (unless disabled)."""

    pattern: str
    enabled: bool = True
    algorithm: str = "hmac-sha256"
    fields: tuple[str, ...] = ("message_id", "subject")


@dataclass(frozen=True)
class SignaturePolicy:
    rules: tuple[SignatureRule, ...] = ()
    algorithm_header: str = "X-Signature-Algorithm"
    key_id_header: str = "X-Signature-Key-Id"
    signature_header: str = "X-Signature"
    schema: str = "message-authenticity"
    version: int = 1


def signed_document(algorithm: Column, key_id: Column, fields: tuple[str, ...], policy: SignaturePolicy) -> Column:
    """Canonical JSON (sorted keys, nulls kept) of what a signature covers, as UTF-8 bytes."""
    metadata = F.struct(*[F.col(f).alias(f) for f in sorted(fields)])
    doc = F.struct(
        algorithm.alias("algorithm"),
        key_id.alias("key_id"),
        metadata.alias("metadata"),
        F.sha2(F.coalesce(F.col("data"), F.lit(b"").cast("binary")), 256).alias("payload_sha256"),
        F.lit(policy.schema).alias("schema"),
        F.lit(policy.version).alias("version"),
    )
    return F.encode(canonical_json(doc), "UTF-8")


def verify_signatures(env: DataFrame, keyring: DataFrame, policy: SignaturePolicy) -> DataFrame:
    """Adds ``signature_reason`` (null when accepted or not covered).

    The first rule whose pattern matches applies; a disabled rule exempts the message.
    """
    if not policy.rules:
        return env.withColumn("signature_reason", F.lit(None).cast("string"))
    rule_idx = None
    for i, r in enumerate(policy.rules):
        cond = subject_matches(F.col("subject"), r.pattern)
        rule_idx = F.when(cond, F.lit(i)) if rule_idx is None else rule_idx.when(cond, F.lit(i))
    keys = keyring_pads(keyring, "signing").select(
        F.col("key_id").alias("_sig_key"), F.col("algorithm").alias("_sig_key_alg"), "ipad_key", "opad_key"
    )
    df = (
        env.withColumn("_sig_rule", rule_idx)
        .withColumn("_sig_alg", header(policy.algorithm_header))
        .withColumn("_sig_kid", header(policy.key_id_header))
        .withColumn("_sig_val", header(policy.signature_header))
    )
    df = df.join(keys, df["_sig_kid"] == keys["_sig_key"], "left")
    reason = None
    for i, r in enumerate(policy.rules):
        if not r.enabled:
            continue
        expected = b64(
            hmac_sha256(F.col("ipad_key"), F.col("opad_key"), signed_document(F.col("_sig_alg"), F.col("_sig_kid"), r.fields, policy))
        )
        rr = (
            F.when(F.col("_sig_alg").isNull(), F.lit("algorithm_header_missing"))
            .when(F.col("_sig_alg") != F.lit(r.algorithm), F.lit("algorithm_mismatch"))
            .when(F.col("_sig_kid").isNull(), F.lit("key_id_header_missing"))
            .when(F.col("_sig_key").isNull(), F.lit("key_id_mismatch"))
            .when(F.col("_sig_val").isNull(), F.lit("signature_header_missing"))
            # digests, so that the comparison takes the same time wherever the texts differ
            .when(F.sha2(F.encode("_sig_val", "UTF-8"), 256) != F.sha2(F.encode(expected, "UTF-8"), 256), F.lit("signature_invalid"))
        )
        cond = F.col("_sig_rule") == F.lit(i)
        reason = F.when(cond, rr) if reason is None else reason.when(cond, rr)
    reason = F.lit(None).cast("string") if reason is None else reason
    return df.withColumn("signature_reason", reason).drop(
        "_sig_rule", "_sig_alg", "_sig_kid", "_sig_val", "_sig_key", "_sig_key_alg", "ipad_key", "opad_key"
    )


def sign_messages(env: DataFrame, keyring: DataFrame, key_id: str, policy: SignaturePolicy, fields: tuple[str, ...] = ("message_id", "subject"), algorithm: str = "hmac-sha256") -> DataFrame:
    """Adds ``signature_algorithm``, ``signature_key_id`` and ``signature`` that ``verify_signatures`` accepts."""
    keys = keyring_pads(keyring, "signing").filter(F.col("key_id") == key_id).select(
        F.col("key_id").alias("_sign_kid"), F.col("ipad_key").alias("_ipad"), F.col("opad_key").alias("_opad")
    )
    df = env.withColumn("_sign_kid", F.lit(key_id)).join(keys, "_sign_kid", "left").drop("_sign_kid")
    sig = b64(hmac_sha256(F.col("_ipad"), F.col("_opad"), signed_document(F.lit(algorithm), F.lit(key_id), fields, policy)))
    return (
        df.withColumn("signature_algorithm", F.lit(algorithm))
        .withColumn("signature_key_id", F.lit(key_id))
        .withColumn("signature", sig)
        .drop("_ipad", "_opad")
    )


# ---------------------------------------------------------------- size policy

SIZE_LIMIT_ORDER = (
    "payload_bytes",
    "header_count",
    "header_name_bytes",
    "header_value_bytes",
    "header_total_bytes",
    "label_count",
    "label_bytes",
    "labels_total_bytes",
)


@dataclass(frozen=True)
class SizeLimits:
    payload_bytes: int | None = 16 * 1024 * 1024
    header_count: int | None = 128
    header_name_bytes: int | None = 256
    header_value_bytes: int | None = 8 * 1024
    header_total_bytes: int | None = 64 * 1024
    label_count: int | None = 64
    label_bytes: int | None = 128
    labels_total_bytes: int | None = 4 * 1024
    # opt-in limits on what is derived from a message: its context, its audit snapshot, and both with the normalized payload
    context_bytes: int | None = None
    snapshot_bytes: int | None = None
    record_bytes: int | None = None
    batch_messages: int | None = None  # opt-in: refuse a whole batch over this many rows


def _sum_lengths(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.octet_length(x).cast("long"))


def _max_length(arr: Column) -> Column:
    return F.coalesce(F.array_max(F.transform(arr, lambda x: F.octet_length(x).cast("long"))), F.lit(0).cast("long"))


def apply_size_policy(env: DataFrame, limits: SizeLimits) -> DataFrame:
    """Adds ``size_violations`` (names of every limit with ``actual > limit``, in a fixed order)."""
    names = F.transform(F.col("header_entries"), lambda e: e["key"])
    values = F.transform(F.col("header_entries"), lambda e: e["value"])
    actual = {
        "payload_bytes": F.octet_length(F.coalesce(F.col("data"), F.lit(b"").cast("binary"))).cast("long"),
        "header_count": F.size(F.col("header_entries")).cast("long"),
        "header_name_bytes": _max_length(names),
        "header_value_bytes": _max_length(values),
        "header_total_bytes": _sum_lengths(names) + _sum_lengths(values),
        "label_count": F.size(F.col("labels")).cast("long"),
        "label_bytes": _max_length(F.col("labels")),
        "labels_total_bytes": _sum_lengths(F.col("labels")),
    }
    checks = [
        F.when(actual[name] > F.lit(getattr(limits, name)), F.lit(name))
        for name in SIZE_LIMIT_ORDER
        if getattr(limits, name) is not None
    ]
    v = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    df = env.withColumn("size_violations", v)
    if limits.batch_messages is not None:
        n = env.count()
        if n > limits.batch_messages:
            df = df.withColumn("size_violations", F.array_union(F.col("size_violations"), F.array(F.lit("batch_messages"))))
    return df


def apply_record_limits(prepared: DataFrame, limits: SizeLimits) -> DataFrame:
    """Reject accepted rows whose context, snapshot or whole record is over its limit, at stage ``size``.

    Runs after the snapshot is made, since that is what is measured.
    """
    size = {"context_bytes": F.coalesce(F.octet_length("context"), F.lit(0)), "snapshot_bytes": F.octet_length("metadata_for_hash")}
    size["record_bytes"] = size["context_bytes"] + size["snapshot_bytes"] + F.coalesce(F.octet_length("value_json"), F.lit(0))
    over = [F.when(actual > getattr(limits, name), F.lit(name)) for name, actual in size.items() if getattr(limits, name) is not None]
    if not over:
        return prepared
    found = F.when(F.col("stage").isNull(), F.coalesce(*over))
    return prepared.withColumns({"stage": F.when(found.isNotNull(), F.lit("size")).otherwise(F.col("stage")), "reason": F.coalesce(found, F.col("reason"))})


# ---------------------------------------------------------------- content policy

CONTENT_REASON_ORDER = (
    "priority_required",
    "classification_required",
    "required_label_missing",
    "mission_metadata_required",
    "encrypted_payload_required",
    "payload_too_large",
    "mission_metadata_key_not_allowed",
)


@dataclass(frozen=True)
class ContentRule:
    """Requirements for subjects matching ``pattern``; every matching rule applies."""

    pattern: str
    require_priority: bool = False
    require_classification: bool = False
    required_labels: tuple[str, ...] = ()
    require_context: bool = False
    require_encrypted: bool = False
    max_payload_bytes: int | None = None
    allowed_context_keys: tuple[str, ...] | None = None


@dataclass(frozen=True)
class ContentPolicy:
    rules: tuple[ContentRule, ...] = ()
    reject_uncovered: bool = False


def apply_content_policy(env: DataFrame, policy: ContentPolicy) -> DataFrame:
    """Adds ``content_reasons``: the reasons of all matching rules, in rule order, without repeats."""
    per_rule = []
    for r in policy.rules:
        checks = []
        if r.require_priority:
            checks.append(F.when(F.col("priority").isNull(), F.lit("priority_required")))
        if r.require_classification:
            checks.append(F.when(F.col("classification").isNull(), F.lit("classification_required")))
        if r.required_labels:
            need = F.array(*[F.lit(x) for x in r.required_labels])
            checks.append(F.when(F.size(F.array_except(need, F.coalesce(F.col("labels"), F.array().cast("array<string>")))) > 0, F.lit("required_label_missing")))
        if r.require_context:
            checks.append(F.when(F.col("context").isNull(), F.lit("mission_metadata_required")))
        if r.require_encrypted:
            checks.append(F.when(~F.coalesce(F.col("encrypted"), F.lit(False)), F.lit("encrypted_payload_required")))
        if r.max_payload_bytes is not None:
            checks.append(F.when(F.octet_length("data") > r.max_payload_bytes, F.lit("payload_too_large")))
        if r.allowed_context_keys is not None:
            keys = F.json_object_keys(F.col("context"))
            allowed = F.array(*[F.lit(k) for k in r.allowed_context_keys])
            checks.append(F.when(F.size(F.array_except(F.coalesce(keys, F.array().cast("array<string>")), allowed)) > 0, F.lit("mission_metadata_key_not_allowed")))
        if not checks:
            continue
        matched = subject_matches(F.col("subject"), r.pattern)
        per_rule.append(F.when(matched, F.array_compact(F.array(*checks))).otherwise(F.array().cast("array<string>")))
    reasons = F.array_distinct(F.flatten(F.array(*per_rule))) if per_rule else F.array().cast("array<string>")
    if policy.reject_uncovered:
        covered = F.lit(False)
        for r in policy.rules:
            covered = covered | subject_matches(F.col("subject"), r.pattern)
        reasons = F.when(covered, reasons).otherwise(F.array(F.lit("subject_not_covered_by_policy")))
    return env.withColumn("content_reasons", reasons)


# ---------------------------------------------------------------- dead-letter split

STAGES = ("context", "authenticity", "size", "content")


def with_gate_verdict(env: DataFrame) -> DataFrame:
    """Adds ``stage`` and ``reason`` of the first failing gate (null for accepted rows).

    Needs ``context_reason``, ``signature_reason``, ``size_violations`` and ``content_reasons``.
    """
    stage = (
        F.when(F.col("context_reason").isNotNull(), F.lit("context"))
        .when(F.col("signature_reason").isNotNull(), F.lit("authenticity"))
        .when(F.size("size_violations") > 0, F.lit("size"))
        .when(F.size("content_reasons") > 0, F.lit("content"))
    )
    reason = (
        F.when(F.col("context_reason").isNotNull(), F.lit("context_invalid"))
        .when(F.col("signature_reason").isNotNull(), F.col("signature_reason"))
        .when(F.size("size_violations") > 0, F.get(F.col("size_violations"), 0))
        .when(F.size("content_reasons") > 0, F.get(F.col("content_reasons"), 0))
    )
    return env.withColumn("stage", stage).withColumn("reason", reason)


def dead_letter_records(rejected: DataFrame, include_payload: bool = True, include_headers: bool = True, include_error: bool = True, dead_lettered_at: Column | None = None) -> DataFrame:
    """Dead-letter rows for rejected envelopes (needs presence and idempotency columns)."""
    cols = [
        (F.current_timestamp() if dead_lettered_at is None else dead_lettered_at).alias("dead_lettered_at"),
        "arrival", "subject", "stream", "consumer", "stream_sequence", "consumer_sequence", "message_id",
        "priority", "classification", "labels", "redelivered", "pending", "idempotency_key",
        F.col("unavailable_reason").alias("idempotency_key_unavailable_reason"),
        presence_struct().alias("payload"),
        "payload_present", "payload_omitted", "original_size_bytes",
        "stage", "reason",
    ]
    if include_error:
        cols += [
            F.lit("ValidationError").alias("error_type"),
            F.concat(F.col("stage"), F.lit(" gate rejected message: "), F.col("reason")).alias("error"),
            "timestamp",
        ]
    if include_headers:
        cols.append(F.col("raw_headers").alias("headers"))
    if include_payload:
        cols.append(F.when(F.col("payload_present"), b64(F.col("data"))).alias("payload_base64"))
        cols.append(F.when(F.col("payload_omitted"), F.lit("payload_omitted")).alias("payload_unavailable_reason"))
    return rejected.select(*cols)
