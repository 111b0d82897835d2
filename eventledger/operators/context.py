"""The JSON context header and the closed security-label profile.

The context object carries flow identifiers (correlation, causation, mission, tasking, track).  It is
validated recursively (strict JSON, depth, sizes, key pattern, no secret-like keys) and stored in
canonical form.  The security-label profile is a closed object whose absent priority, classification
and labels inherit the message metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions import udfs
from eventledger.functions.validation import CONTEXT_MAX_BYTES
from eventledger.operators.envelope import header

CONTEXT_HEADER = "X-Context"
SECURITY_LABELS_HEADER = "X-Security-Labels"


def with_context(env: DataFrame, max_bytes: int = CONTEXT_MAX_BYTES, allowed_profiles: tuple[str, ...] = (), header_name: str = CONTEXT_HEADER,
                 checked: Column | None = None) -> DataFrame:
    """Adds ``context`` (canonical JSON or null) and ``context_reason`` (null when valid or absent).

    ``checked`` is the ``context`` field of ``udfs.message_checks`` when it was already computed.
    """
    result = checked if checked is not None else udfs.context_check(header(header_name), max_bytes, allowed_profiles)
    return (
        env.withColumn("_ctx", result)
        .withColumn("context", F.col("_ctx.context"))
        .withColumn("context_reason", F.col("_ctx.reason"))
        .drop("_ctx")
    )


def with_security_labels(env: DataFrame, header_name: str = SECURITY_LABELS_HEADER, checked: Column | None = None) -> DataFrame:
    """Adds ``security_labels`` struct (``present``, ``valid`` and the resolved fields); needs metadata.

    ``checked`` is the ``security`` field of ``udfs.message_checks`` when it was already computed.
    """
    s = F.col("_sec")
    resolved = F.struct(
        s["present"].alias("present"),
        s["valid"].alias("valid"),
        s["profile"].alias("profile"),
        F.when(s["has_priority"], s["priority"]).otherwise(F.col("priority")).alias("priority"),
        F.when(s["has_classification"], s["classification"]).otherwise(F.col("classification")).alias("classification"),
        F.when(s["has_labels"], s["labels"]).otherwise(F.col("labels")).alias("labels"),
        s["owner"].alias("owner"),
        s["originator"].alias("originator"),
        s["policy_id"].alias("policy_id"),
        s["retention_category"].alias("retention_category"),
        s["releasability"].alias("releasability"),
        s["handling_caveats"].alias("handling_caveats"),
        s["extensions"].alias("extensions"),
    )
    return (
        env.withColumn("_sec", checked if checked is not None else udfs.security_labels_raw(header(header_name)))
        .withColumn("security_labels", resolved)
        .drop("_sec")
    )
