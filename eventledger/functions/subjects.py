"""Subject patterns as Column predicates.

A subject is a dot-separated topic.  In a pattern, ``*`` matches exactly one token and a final ``>``
matches one or more tokens; all other tokens compare exactly and case-sensitively.  The predicate is a
single anchored regular expression plus, where the pattern starts with literal tokens, a ``startswith``
on that prefix so Parquet scans can skip row groups.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def pattern_regex(pattern: str) -> str:
    tokens = pattern.split(".")
    parts: list[str] = []
    for i, tok in enumerate(tokens):
        last = i == len(tokens) - 1
        if tok == ">" and last:
            # at least one more token must exist (it may be empty, as "a." splits into two tokens)
            if i == 0:
                return "(?s)\\A.*\\z"
            return "(?s)\\A" + "\\.".join(parts) + "\\..*\\z"
        parts.append("[^.]*" if tok == "*" else re.escape(tok))
    return "(?s)\\A" + "\\.".join(parts) + "\\z"


def literal_prefix(pattern: str) -> str:
    out = []
    for tok in pattern.split("."):
        if tok in ("*", ">"):
            return ".".join(out) + "." if out else ""
        out.append(tok)
    return pattern


def subject_matches(subject: Column, pattern: str) -> Column:
    """Column that is true when ``subject`` matches ``pattern``, false otherwise (also for a null subject).

    Built as plain conjuncts (``IS NOT NULL``, ``=`` or ``startswith``, then the regex) so that a filter on
    it reaches the Parquet scan.
    """
    present = subject.isNotNull()
    if pattern == ">":
        return present
    if "*" not in pattern.split(".") and ">" not in pattern.split("."):
        return present & (subject == F.lit(pattern))
    cond = present
    prefix = literal_prefix(pattern)
    if prefix:
        cond = cond & subject.startswith(prefix)
    return cond & subject.rlike(pattern_regex(pattern))


def subject_matches_any(subject: Column, patterns: list[str]) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | subject_matches(subject, p)
    return cond
