"""Routing jobs: route selection, fan-out rows, table routing and the routing report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.routing import fan_out, route_tables, routes_from_table, select_routes
from eventledger.plans import settings
from eventledger.plans.common import envelopes, table, with_metadata


def routed(spark: SparkSession, base: str, env: DataFrame | None = None) -> DataFrame:
    env = with_metadata(envelopes(spark, base)) if env is None else env
    routes = routes_from_table(table(spark, base, "route_rules"))
    return select_routes(env, routes, mode="all", no_match="ignore")


def route_selection(spark: SparkSession, base: str) -> DataFrame:
    """Each message matched against the route rules, with its de-duplicated destination targets."""
    return routed(spark, base).select("arrival", "action", "matched_routes", "targets")


def fan_out_targets(spark: SparkSession, base: str) -> DataFrame:
    """One delivery row per message and target, with batch-level requirement flags."""
    return fan_out(routed(spark, base), settings.FAN_OUT_BATCH).select(
        "arrival", "sink", "required", "batch_id", "batch_required", "position"
    )


def table_routing(spark: SparkSession, base: str) -> DataFrame:
    """Destination table and key strategy of each message by the first matching subject route."""
    return route_tables(envelopes(spark, base), list(settings.TABLE_ROUTES), settings.DEFAULT_TABLE_ROUTE).select(
        "arrival", "target_table", "key_strategy"
    )


def routing_report(spark: SparkSession, base: str) -> DataFrame:
    """Route matches, routed and unrouted messages, targets selected, and delivery results by requirement."""
    routes = routes_from_table(table(spark, base, "route_rules"))
    r = select_routes(with_metadata(envelopes(spark, base)), routes)
    aggs = [F.count_if(F.array_contains("matched_routes", rt.name)).alias(f"m{i}") for i, rt in enumerate(routes)]
    aggs += [
        F.count_if(F.col("action") == "routed").alias("routed"),
        F.count_if(F.col("action") != "routed").alias("unrouted"),
        F.sum(F.size("targets")).cast("long").alias("targets_selected"),
    ]
    wide = r.agg(*aggs)
    rows = [F.struct(F.lit("route_match").alias("metric"), F.lit(rt.name).alias("name"), F.col(f"m{i}").cast("long").alias("value")) for i, rt in enumerate(routes)]
    rows += [F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("name"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("value")) for m in ("routed", "unrouted", "targets_selected")]
    routing_part = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    outcomes = table(spark, base, "delivery_outcomes").dropDuplicates()
    statuses = ("committed", "failed", "timed_out")
    d_aggs = []
    for req, prefix in ((True, "required"), (False, "optional")):
        for st in statuses:
            d_aggs.append(F.count_if((F.col("required") == F.lit(req)) & (F.col("status") == F.lit(st))).alias(f"{prefix}_{st}"))
    dw = outcomes.agg(*d_aggs)
    drows = [F.struct(F.lit(c).alias("metric"), F.lit(None).cast("string").alias("name"), F.col(c).cast("long").alias("value")) for c in dw.columns]
    delivery_part = dw.select(F.explode(F.array(*drows)).alias("r")).select("r.*")
    return routing_part.unionByName(delivery_part)


# Reference SQL (DuckDB, tables as views under their names) stating what table routing returns.

TABLE_ROUTING_SQL = """
SELECT arrival,
       CASE WHEN regexp_full_match(subject, 'orders\\..*', 's') THEN 'events_orders'
            WHEN regexp_full_match(subject, 'payments\\..*', 's') THEN 'events_payments'
            WHEN regexp_full_match(subject, 'tracks\\.[^.]*\\.position', 's') THEN 'events_tracks'
            ELSE 'events_other' END AS target_table,
       CASE WHEN regexp_full_match(subject, 'orders\\..*', 's') THEN 'stream_sequence'
            WHEN regexp_full_match(subject, 'payments\\..*', 's') THEN 'message_id'
            ELSE 'stream_sequence' END AS key_strategy
FROM broker_messages
"""
