"""Context and security labels of every message from its header, a rule for its subject or a default, judged by allow-lists."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.subjects import subject_matches
from eventledger.operators.context import CONTEXT_HEADER, SECURITY_LABELS_HEADER
from eventledger.operators.envelope import header

LABELS_PROFILE = "security-labels"


@dataclass(frozen=True)
class Labels:
    """Labels for messages that bring none; their priority and classification are those of the message."""

    releasability: tuple[str, ...] = ()
    handling_caveats: tuple[str, ...] = ()
    retention_category: str | None = None


@dataclass(frozen=True)
class HandlingPolicy:
    """Rules are (subject pattern, value) pairs, of which the first match counts; a value of None gives no context or labels.

    An allow-list of None allows everything; a message without the field passes any list.
    """

    context_rules: tuple[tuple[str, str | None], ...] = ()
    default_context: str | None = None
    label_rules: tuple[tuple[str, Labels | None], ...] = ()
    default_labels: Labels | None = None
    allowed_priorities: tuple[str, ...] | None = None
    allowed_classifications: tuple[str, ...] | None = None
    allowed_releasability: tuple[str, ...] | None = None
    allowed_caveats: tuple[str, ...] | None = None
    allowed_retention: tuple[str, ...] | None = None


def _by_subject(rules: tuple, default: object, value: Callable[[object], Column]) -> Column:
    """``value`` of the first rule that matches the subject, else of the default."""
    chosen = value(default)
    for pattern, given in reversed(rules):
        chosen = F.when(subject_matches(F.col("subject"), pattern), value(given)).otherwise(chosen)
    return chosen


def _texts(values: tuple[str, ...]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def judge_handling(rows: DataFrame, policy: HandlingPolicy) -> DataFrame:
    """Adds ``handling_context``, ``handling`` (the labels as a struct, null without labels) and ``handling_reason``, the
    first rule that the message breaks.

    Needs the columns of ``with_context`` and ``with_security_labels``.
    """
    label = F.col("security_labels")
    own_context, own_labels = header(CONTEXT_HEADER).isNotNull(), header(SECURITY_LABELS_HEADER).isNotNull()
    context = F.when(own_context, F.col("context")).otherwise(_by_subject(policy.context_rules, policy.default_context, lambda c: F.lit(c).cast("string")))
    bad_labels = own_labels & (~label["valid"] | F.coalesce(label["profile"] != LABELS_PROFILE, F.lit(False)))
    without = F.when(own_labels, ~label["present"] | bad_labels).otherwise(_by_subject(policy.label_rules, policy.default_labels, lambda v: F.lit(v is None)))

    def field(name: str, given: Callable[[object], Column]) -> Column:
        """The message's own label, else that of its rule."""
        return F.when(own_labels, label[name]).otherwise(_by_subject(policy.label_rules, policy.default_labels, lambda v: given(v or Labels()))).alias(name)

    labels = F.struct(
        field("priority", lambda v: F.col("priority")),
        field("classification", lambda v: F.col("classification")),
        field("releasability", lambda v: _texts(v.releasability)),
        field("handling_caveats", lambda v: _texts(v.handling_caveats)),
        field("retention_category", lambda v: F.lit(v.retention_category).cast("string")),
    )
    judged = rows.withColumns({"handling_context": context, "handling": F.when(~without, labels)})
    reason = F.when(own_context & F.col("context_reason").isNotNull(), "context_invalid").when(bad_labels, "labels_invalid")
    for name, allowed, broken in (
        ("priority", policy.allowed_priorities, "priority_not_allowed"),
        ("classification", policy.allowed_classifications, "classification_not_allowed"),
        ("releasability", policy.allowed_releasability, "releasability_not_allowed"),
        ("handling_caveats", policy.allowed_caveats, "caveat_not_allowed"),
        ("retention_category", policy.allowed_retention, "retention_not_allowed"),
    ):
        if allowed is not None:
            value = F.col(f"handling.{name}")
            listed = name in ("releasability", "handling_caveats")
            reason = reason.when(F.exists(value, lambda x: ~x.isin(*allowed)) if listed else ~value.isin(*allowed), broken)
    return judged.withColumn("handling_reason", reason)
