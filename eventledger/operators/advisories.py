"""Broker advisory events: sorting into kinds, and tying delivery advisories to the messages they name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.subjects import subject_matches
from eventledger.functions.udfs import json_object_text

PREFIX = "$JS.EVENT.ADVISORY"
TYPE_PREFIX = "io.nats.jetstream.advisory.v1."
# advisory kinds named by the event's JSON "type" (after the prefix above)
KINDS = (
    "api_audit", "consumer_action", "consumer_leader_elected", "consumer_quorum_lost", "max_deliver",
    "nak", "stream_action", "stream_leader_elected", "stream_quorum_lost", "terminated",
)
STREAM_EVENTS = ("CREATED", "DELETED", "MODIFIED", "LEADER_ELECTED", "QUORUM_LOST")
CONSUMER_EVENTS = ("CREATED", "DELETED", "MODIFIED", "MAX_DELIVERIES", "MSG_NAKED", "MSG_TERMINATED", "LEADER_ELECTED", "QUORUM_LOST")
MAX_ADVISORY_BYTES = 65_536

# subject event name -> kind, for stream and consumer advisories
STREAM_KIND = {"CREATED": "stream_action", "DELETED": "stream_action", "MODIFIED": "stream_action",
               "LEADER_ELECTED": "stream_leader_elected", "QUORUM_LOST": "stream_quorum_lost"}
CONSUMER_KIND = {"CREATED": "consumer_action", "DELETED": "consumer_action", "MODIFIED": "consumer_action",
                 "MAX_DELIVERIES": "max_deliver", "MSG_NAKED": "nak", "MSG_TERMINATED": "terminated",
                 "LEADER_ELECTED": "consumer_leader_elected", "QUORUM_LOST": "consumer_quorum_lost"}


def allowed_patterns() -> list[str]:
    pats = [f"{PREFIX}.API", f"{PREFIX}.API.>"]
    pats += [f"{PREFIX}.STREAM.{x}.*" for x in STREAM_EVENTS]
    pats += [f"{PREFIX}.CONSUMER.{x}.*.*" for x in CONSUMER_EVENTS]
    return pats


def _kind_by_subject(subject: Column) -> Column:
    chain = F.when(subject_matches(subject, f"{PREFIX}.API") | subject_matches(subject, f"{PREFIX}.API.>"), F.lit("api_audit"))
    for ev, kind in STREAM_KIND.items():
        chain = chain.when(subject_matches(subject, f"{PREFIX}.STREAM.{ev}.*"), F.lit(kind))
    for ev, kind in CONSUMER_KIND.items():
        chain = chain.when(subject_matches(subject, f"{PREFIX}.CONSUMER.{ev}.*.*"), F.lit(kind))
    return chain.otherwise(F.lit("unsupported"))


def classify_advisories(adv: DataFrame) -> DataFrame:
    """Adds ``category``: ``filtered``, ``parse_error`` or the advisory kind, and ``json`` (object text)."""
    allowed = F.lit(False)
    for p in allowed_patterns():
        allowed = allowed | subject_matches(F.col("subject"), p)
    parsed = adv.withColumn("json", F.when(F.octet_length("data") <= MAX_ADVISORY_BYTES, json_object_text(F.col("data"))))
    typ = F.try_variant_get(F.try_parse_json(F.col("json")), "$.type", "variant")
    type_str = F.when(F.schema_of_variant(typ) == F.lit("STRING"), F.try_variant_get(F.try_parse_json(F.col("json")), "$.type", "string"))
    known = type_str.isin([TYPE_PREFIX + k for k in KINDS])
    kind = F.when(known, F.substring(type_str, len(TYPE_PREFIX) + 1, 64)).otherwise(_kind_by_subject(F.col("subject")))
    category = F.when(~allowed, F.lit("filtered")).when(F.col("json").isNull(), F.lit("parse_error")).otherwise(kind)
    return parsed.withColumn("category", category)


def advisory_counts(adv: DataFrame) -> DataFrame:
    return classify_advisories(adv).groupBy("category").agg(F.count(F.lit(1)).alias("rows"))


def _json_long(field: str) -> Column:
    v = F.try_variant_get(F.try_parse_json(F.col("json")), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT") | F.schema_of_variant(v).startswith("DECIMAL"),
                  F.try_variant_get(F.try_parse_json(F.col("json")), f"$.{field}", "bigint"))


def _json_string(field: str) -> Column:
    v = F.try_variant_get(F.try_parse_json(F.col("json")), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(F.try_parse_json(F.col("json")), f"$.{field}", "string"))


def poison_report(adv: DataFrame, messages: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Max-delivery and termination advisories with the message they name and whether it was dead-lettered."""
    c = classify_advisories(adv).filter(F.col("category").isin("max_deliver", "terminated"))
    c = c.select(
        "arrival", F.col("category").alias("kind"), _json_string("stream").alias("stream"),
        _json_long("stream_seq").alias("stream_seq"), _json_long("deliveries").alias("deliveries"),
    ).filter(F.col("stream").isNotNull() & F.col("stream_seq").isNotNull())
    positions = c.select("stream", F.col("stream_seq").alias("stream_sequence")).distinct()
    named = messages.join(positions, ["stream", "stream_sequence"], "left_semi").groupBy("stream", "stream_sequence").agg(
        F.min_by("subject", "arrival").alias("subject")
    )
    dl = dead_letters.join(positions, ["stream", "stream_sequence"], "left_semi").select("stream", "stream_sequence").distinct().withColumn("dead_lettered", F.lit(True))
    out = c.join(named, (c["stream"] == named["stream"]) & (c["stream_seq"] == named["stream_sequence"]), "left").drop(named["stream"]).drop("stream_sequence")
    out = out.join(dl, (out["stream"] == dl["stream"]) & (out["stream_seq"] == dl["stream_sequence"]), "left").drop(dl["stream"]).drop("stream_sequence")
    return out.select("arrival", "kind", "stream", "stream_seq", "deliveries", "subject", F.coalesce("dead_lettered", F.lit(False)).alias("dead_lettered"))
