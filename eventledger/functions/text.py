"""Text helpers that behave like Python's ``str.strip`` and control-character checks, on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming names and metadata values: ASCII white space,
# the four ASCII separators U+001C..U+001F, and the Unicode space characters.
_WS = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
CONTROL_PATTERN = "[\\x00-\\x1f\\x7f]"


def canonical_json(doc: Column) -> Column:
    """JSON text of a struct with nulls kept and control characters escaped in lower case.

    With sorted fields this is the one form that is signed, hashed and verified, here and by other writers.
    """
    text = F.to_json(doc, {"ignoreNullFields": "false"})
    lower = text
    for code in (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20)):
        # an even number of backslashes before the escape belongs to the text itself
        lower = F.regexp_replace(lower, rf"(?<!\\)((?:\\\\)*)\\u{code:04X}", rf"$1\\u{code:04x}")
    return F.when(F.instr(text, "\\u00") > 0, lower).otherwise(text)


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space (Unicode-aware, unlike ``F.trim`` which strips spaces only)."""
    return F.btrim(col, F.lit(_WS))


def blank_to_null(col: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    stripped = strip_ws(col)
    return F.when(stripped == F.lit(""), F.lit(None).cast("string")).otherwise(stripped)


def split_clean(col: Column, sep: str = ";") -> Column:
    """Split on ``sep``, trim items, drop empty items and repeats, keeping first-seen order."""
    items = F.transform(F.split(col, sep_regex(sep), -1), lambda x: strip_ws(x))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def sep_regex(sep: str) -> str:
    import re

    return re.escape(sep)
