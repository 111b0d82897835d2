"""Header normalization and case-blind lookup on ``array<struct<key, value>>`` columns.

Raw headers keep their order and repeats.  Normalizing trims names, drops null values and empty or
control-character names, and collapses entries with the same exact name into one, at the first
position, carrying the last value.  Lookups ignore case and take the first surviving entry.  Everything
stays JVM-side (higher-order functions), and each header array is projected once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventledger.functions.text import CONTROL_PATTERN, strip_ws


def normalize_entries(raw: Column) -> Column:
    """Clean header entries: ``array<struct<key, value>>`` with unique, trimmed, printable names."""
    trimmed = F.transform(
        F.coalesce(raw, F.array().cast("array<struct<key:string,value:string>>")),
        lambda e: F.struct(strip_ws(e["key"]).alias("key"), e["value"].alias("value")),
    )
    kept = F.filter(
        trimmed,
        lambda e: e["value"].isNotNull()
        & e["key"].isNotNull()
        & (e["key"] != F.lit(""))
        & ~e["key"].rlike(CONTROL_PATTERN),
    )
    return kept


def collapse_entries(kept: Column) -> Column:
    """Keep the first entry of each exact name, with the value of the last entry of that name."""
    names = F.array_distinct(kept["key"])  # first-seen order
    collapsed = F.transform(
        names,
        lambda n: F.struct(
            n.alias("key"),
            F.element_at(F.filter(kept, lambda p: p["key"] == n), -1)["value"].alias("value"),
        ),
    )
    # most messages repeat no name, and a search for each name costs the square of their number
    return F.when(F.size(names) == F.size(kept), kept).otherwise(collapsed)


def lookup(entries: Column, name: str) -> Column:
    """Value of the first entry whose name equals ``name`` ignoring case, else null."""
    hit = F.filter(entries, lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    return F.get(hit, 0)["value"]


def to_map(entries: Column) -> Column:
    return F.map_from_entries(entries)


def index_entries(entries: Column) -> Column:
    """Map from lower-cased name to the value of the first entry with that name (case-blind lookups).

    Built once per message; every later lookup is then a map access instead of a scan of the entries.
    """
    lowered = F.transform(entries["key"], lambda k: F.lower(k))
    names = F.array_distinct(lowered)
    values = F.transform(names, lambda n: F.element_at(entries, F.array_position(lowered, n).cast("int"))["value"])
    return F.when(F.size(names) == F.size(entries), F.map_from_arrays(lowered, entries["value"])).otherwise(F.map_from_arrays(names, values))


def lookup_index(index: Column, name: str) -> Column:
    """Value of header ``name`` (case ignored) from an ``index_entries`` map, or null."""
    return F.try_element_at(index, F.lit(name.lower()))


_CONTROL_CHARS = {chr(i) for i in range(32)} | {chr(127)}


def lookup_raw(entries, name: str) -> str | None:
    """Python twin of ``lookup(collapse_entries(normalize_entries(raw)), name)`` for one raw header list.

    For Python code that holds single messages.  Jobs look headers up in Spark and send Python only the values it checks:
    whole header lists cost far more to convert than to search.
    """
    if entries is None:
        return None
    wanted = name.lower()
    hit_name = None
    value = None
    for e in entries:
        if e is None:
            continue
        k, v = e["key"], e["value"]
        if k is None or v is None:
            continue
        k = k.strip()
        # an unprintable name counts as absent; only names that match are looked at, as most don't
        if hit_name is None and k and k.lower() == wanted and _CONTROL_CHARS.isdisjoint(k):
            hit_name = k
        if hit_name is not None and k == hit_name:
            value = v
    return value
