"""Routing: which destinations each message goes to, one row per delivery, and table routing.

Route rules are configuration (a handful of rows).  They are read once, size-checked, and compiled
into literal Column predicates, so routing is a single narrow projection that Catalyst can fold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventledger.functions.subjects import subject_matches

TARGET_TYPE = "array<struct<sink:string,required:boolean>>"


@dataclass(frozen=True)
class Route:
    name: str
    subject_pattern: str
    targets: tuple[tuple[str, bool], ...]
    priorities: tuple[str, ...] | None = None
    classifications: tuple[str, ...] | None = None
    labels_all: tuple[str, ...] | None = None
    labels_any: tuple[str, ...] | None = None
    labels_none: tuple[str, ...] | None = None
    headers: tuple[tuple[str, tuple[str, ...]], ...] | None = None  # header name -> allowed values


def _tuple_or_none(v):
    return None if v is None else tuple(v)


def routes_from_table(rules: DataFrame) -> list[Route]:
    """Compile a route-rule table (ordered by ``position``) into ``Route`` objects."""
    out = []
    for r in rules.orderBy("position", "route_name").collect():
        out.append(
            Route(
                name=r["route_name"],
                subject_pattern=r["subject_pattern"],
                targets=tuple((t["sink"], bool(t["required"])) for t in (r["targets"] or [])),
                priorities=_tuple_or_none(r["priorities"]),
                classifications=_tuple_or_none(r["classifications"]),
                labels_all=_tuple_or_none(r["labels_all"]),
                labels_any=_tuple_or_none(r["labels_any"]),
                labels_none=_tuple_or_none(r["labels_none"]),
            )
        )
    return out


def _arr(values: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def route_condition(route: Route) -> Column:
    labels = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
    cond = subject_matches(F.col("subject"), route.subject_pattern)
    if route.priorities is not None:
        cond = cond & F.coalesce(F.col("priority").isin(list(route.priorities)), F.lit(False))
    if route.classifications is not None:
        cond = cond & F.coalesce(F.col("classification").isin(list(route.classifications)), F.lit(False))
    if route.labels_all is not None:
        cond = cond & (F.size(F.array_except(_arr(route.labels_all), labels)) == 0)
    if route.labels_any is not None:
        cond = cond & F.coalesce(F.arrays_overlap(labels, _arr(route.labels_any)), F.lit(False))
    if route.labels_none is not None:
        cond = cond & ~F.coalesce(F.arrays_overlap(labels, _arr(route.labels_none)), F.lit(False))
    if route.headers:
        from eventledger.operators.envelope import header

        for name, allowed in route.headers:
            cond = cond & F.coalesce(header(name).isin(list(allowed)), F.lit(False))
    return cond


def _targets_literal(route: Route) -> Column:
    return F.array(
        *[F.struct(F.lit(s).alias("sink"), F.lit(req).alias("required")) for s, req in route.targets]
    ).cast(TARGET_TYPE)


def dedupe_targets(targets: Column) -> Column:
    """Keep the first entry per sink, in order."""
    sinks = F.array_distinct(F.transform(targets, lambda t: t["sink"]))
    return F.transform(sinks, lambda s: F.get(F.filter(targets, lambda t: t["sink"] == s), 0))


def select_routes(df: DataFrame, routes: list[Route], mode: str = "all", no_match: str = "ignore", default_route: Route | None = None) -> DataFrame:
    """Adds ``matched_routes``, ``targets`` and ``action`` (``routed``, ``ignored`` or ``rejected``)."""
    if mode not in ("all", "first"):
        raise ValueError("mode must be 'all' or 'first'")
    conds = [route_condition(r) for r in routes]
    empty_names = F.array().cast("array<string>")
    empty_targets = F.array().cast(TARGET_TYPE)
    if mode == "all":
        names = F.array_compact(F.array(*[F.when(c, F.lit(r.name)) for c, r in zip(conds, routes)])) if routes else empty_names
        tlist = F.flatten(F.array(*[F.when(c, _targets_literal(r)).otherwise(empty_targets) for c, r in zip(conds, routes)])) if routes else empty_targets
    else:
        names, tlist = empty_names, empty_targets
        for c, r in reversed(list(zip(conds, routes))):
            names = F.when(c, F.array(F.lit(r.name))).otherwise(names)
            tlist = F.when(c, _targets_literal(r)).otherwise(tlist)
    df = df.withColumn("matched_routes", names).withColumn("_targets", tlist)
    df = df.withColumn("targets", dedupe_targets(F.col("_targets"))).drop("_targets")
    matched = F.size("matched_routes") > 0
    if no_match == "default_route" and default_route is not None:
        df = df.withColumn("targets", F.when(matched, F.col("targets")).otherwise(_targets_literal(default_route)))
        action = F.lit("routed")
    elif no_match == "reject":
        action = F.when(matched, F.lit("routed")).otherwise(F.lit("rejected"))
    else:
        action = F.when(matched, F.lit("routed")).otherwise(F.lit("ignored"))
    return df.withColumn("action", action)


def fan_out(routed: DataFrame, batch_size: int = 64) -> DataFrame:
    """One row per message and target, with batch-level requirement (any required in batch and sink)."""
    rows = routed.select(
        "*", F.posexplode("targets").alias("position", "target")
    ).withColumn("sink", F.col("target.sink")).withColumn("required", F.col("target.required")).drop("target")
    rows = rows.withColumn("batch_id", F.floor(F.col("arrival") / F.lit(batch_size)).cast("long"))
    w = Window.partitionBy("batch_id", "sink")
    return rows.withColumn("batch_required", F.max(F.col("required").cast("int")).over(w) == 1)


@dataclass(frozen=True)
class TableRoute:
    pattern: str
    table: str
    key_strategy: str = "stream_sequence"
    update_columns: tuple[str, ...] | None = None


def route_tables(df: DataFrame, routes: list[TableRoute], default: TableRoute) -> DataFrame:
    """Adds ``target_table`` and ``key_strategy`` from the first matching subject route."""
    t = None
    k = None
    for r in routes:
        c = subject_matches(F.col("subject"), r.pattern)
        t = F.when(c, F.lit(r.table)) if t is None else t.when(c, F.lit(r.table))
        k = F.when(c, F.lit(r.key_strategy)) if k is None else k.when(c, F.lit(r.key_strategy))
    t = F.lit(default.table) if t is None else t.otherwise(F.lit(default.table))
    k = F.lit(default.key_strategy) if k is None else k.otherwise(F.lit(default.key_strategy))
    return df.withColumn("target_table", t).withColumn("key_strategy", k)
