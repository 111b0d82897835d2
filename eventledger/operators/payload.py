"""Payload normalization: classify each body as JSON, text or bytes, wrap non-JSON, and hash it.

Modes:
* ``json_or_envelope`` keeps strict JSON and wraps other UTF-8 as text and the rest as base64;
* ``json_only`` rejects what is not strict JSON;
* ``text_envelope`` wraps every UTF-8 body as text and rejects bytes;
* ``bytes_envelope`` always wraps as base64.
Rejections are a ``payload_reason`` column, never an exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.udfs import normalized_payload

MODES = ("json_or_envelope", "json_only", "text_envelope", "bytes_envelope")


def _b64(col):
    # standard padded base64 without line breaks
    return F.regexp_replace(F.base64(col), "[\\r\\n]", "")


def with_normalized_payload(env: DataFrame, mode: str = "json_or_envelope", checked: Column | None = None) -> DataFrame:
    """Adds ``original_format``, ``wrapped``, ``value_json``, ``sha256``, ``size_bytes``, ``payload_reason``.

    ``checked`` is the ``payload`` field of ``udfs.message_checks`` when it was already computed.
    """
    if mode not in MODES:
        raise ValueError(f"unknown payload mode {mode!r}")
    data = F.coalesce(F.col("data"), F.lit(b"").cast("binary"))
    df = env.withColumn("size_bytes", F.octet_length(data).cast("long")).withColumn("sha256", F.sha2(data, 256))
    if mode == "bytes_envelope":
        return (
            df.withColumn("original_format", F.lit("bytes"))
            .withColumn("wrapped", F.lit(True))
            .withColumn(
                "value_json",
                F.to_json(F.struct(_b64(data).alias("base64"), F.lit("bytes").alias("format"))),
            )
            .withColumn("payload_reason", F.lit(None).cast("string"))
        )
    df = df.withColumn("_np", checked if checked is not None else normalized_payload(data))
    fmt = F.col("_np.format")
    df = df.withColumn("original_format", fmt).withColumn("value_json", F.col("_np.value_json"))
    if mode == "json_or_envelope":
        reason = F.lit(None).cast("string")
    elif mode == "json_only":
        reason = F.when(fmt != "json", F.lit("json_only_rejected"))
    else:  # text_envelope: JSON bodies are kept as text too, bytes are refused
        reason = F.when(fmt == "bytes", F.lit("text_envelope_rejected"))
        df = df.withColumn(
            "value_json",
            F.when(
                fmt == "json",
                F.to_json(F.struct(F.lit("text").alias("format"), F.col("data").cast("string").alias("text"))),
            ).otherwise(F.col("value_json")),
        ).withColumn("original_format", F.when(fmt == "json", F.lit("text")).otherwise(fmt))
    return (
        df.withColumn("wrapped", F.col("original_format") != "json")
        .withColumn("payload_reason", reason)
        .withColumn("value_json", F.when(reason.isNull(), F.col("value_json")))
        .drop("_np")
    )
