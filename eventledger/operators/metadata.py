"""Priority, classification and labels of each message.

Each field takes its header when the header is present (a blank value gives null, or no labels, and
suppresses everything below), else the first subject rule that sets that field, else the policy
default.  The whole resolution is one ``when`` chain per field, so it folds into the projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.subjects import subject_matches
from eventledger.functions.text import blank_to_null, split_clean
from eventledger.operators.envelope import header


@dataclass(frozen=True)
class SubjectRule:
    """Defaults for subjects matching ``pattern``; ``None`` means the rule does not set that field."""

    pattern: str
    priority: str | None = None
    classification: str | None = None
    labels: tuple[str, ...] | None = None


@dataclass(frozen=True)
class MetadataPolicy:
    rules: tuple[SubjectRule, ...] = ()
    default_priority: str | None = "normal"
    default_classification: str | None = "unclassified"
    default_labels: tuple[str, ...] = ()
    priority_header: str = "X-Priority"
    classification_header: str = "X-Classification"
    labels_header: str = "X-Labels"


def _norm_literal(v: str | None) -> str | None:
    if v is None:
        return None
    s = v.strip()
    return s or None


def _labels_literal(values: tuple[str, ...]) -> Column:
    out: list[str] = []
    for v in values:
        s = _norm_literal(v)
        if s is not None and s not in out:
            out.append(s)
    return F.array(*[F.lit(x) for x in out]).cast("array<string>")


def _resolve_scalar(hdr: Column, subject: Column, rules, attr: str, default: str | None) -> Column:
    chain = None
    for r in rules:
        val = getattr(r, attr)
        if val is None:
            continue
        cond = subject_matches(subject, r.pattern)
        lit = F.lit(_norm_literal(val)).cast("string")
        chain = F.when(cond, lit) if chain is None else chain.when(cond, lit)
    dflt = F.lit(_norm_literal(default)).cast("string")
    fallback = dflt if chain is None else chain.otherwise(dflt)
    return F.when(hdr.isNotNull(), blank_to_null(hdr)).otherwise(fallback)


def resolve_metadata(policy: MetadataPolicy, subject: Column | None = None) -> dict[str, Column]:
    subject = F.col("subject") if subject is None else subject
    prio = _resolve_scalar(header(policy.priority_header), subject, policy.rules, "priority", policy.default_priority)
    cls = _resolve_scalar(
        header(policy.classification_header), subject, policy.rules, "classification", policy.default_classification
    )
    lab_hdr = header(policy.labels_header)
    chain = None
    for r in policy.rules:
        if r.labels is None:
            continue
        cond = subject_matches(subject, r.pattern)
        chain = F.when(cond, _labels_literal(r.labels)) if chain is None else chain.when(cond, _labels_literal(r.labels))
    dflt = _labels_literal(policy.default_labels)
    fallback = dflt if chain is None else chain.otherwise(dflt)
    labels = F.when(lab_hdr.isNotNull(), split_clean(lab_hdr)).otherwise(fallback)
    return {"priority": prio, "classification": cls, "labels": labels}


def with_message_metadata(env: DataFrame, policy: MetadataPolicy) -> DataFrame:
    """Adds ``priority``, ``classification`` and ``labels`` (``array<string>``, never null)."""
    cols = resolve_metadata(policy)
    return env.withColumns(cols)
