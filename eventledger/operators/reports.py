"""Reports over event tables: each is one grouped aggregation (map-side partial, then a shuffle on the
group keys) and takes extra grouping columns, including a time ``window``.  Counts are exact; the two
``approx_`` reports use HyperLogLog++ and percentile sketches whose error bounds are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventledger.functions.subjects import subject_matches

GATE_STAGES = ("context", "authenticity", "size", "content")
INGEST_STAGES = (*GATE_STAGES, "encryption", "payload", "sink")


def outcome_counts() -> list[Column]:
    """Fetched, accepted and dead-lettered rows, and rejected ones per stage of an ingest, as plain aggregates: they can be
    observed while a batch is computed."""
    return [
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("stage").isNull()).alias("accepted"),
        F.count_if(F.col("stage").isNotNull()).alias("dead_lettered"),
        *[F.count_if(F.col("stage").eqNullSafe(F.lit(s))).alias(f"rejected.{s}") for s in INGEST_STAGES],
    ]


def _long_format(wide: DataFrame, by: list[str], metrics: list[str]) -> DataFrame:
    """Turn one column per metric into ``(by..., metric, value)`` rows."""
    return wide.unpivot(by, metrics, "metric", "value") if by else wide.unpivot([], metrics, "metric", "value")


def delivery_report(gated: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Fetched, accepted and dead-lettered counts; passed and rejected per gate (``stage`` column)."""
    by = by or []
    stage_idx = F.coalesce(
        F.when(F.col("stage") == "context", 0)
        .when(F.col("stage") == "authenticity", 1)
        .when(F.col("stage") == "size", 2)
        .when(F.col("stage") == "content", 3),
        F.lit(4),
    )
    aggs = [
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("stage").isNull()).alias("accepted"),
        F.count_if(F.col("stage").isNotNull()).alias("dead_lettered"),
    ]
    for i, s in enumerate(GATE_STAGES):
        aggs.append(F.count_if(stage_idx > F.lit(i)).alias(f"passed.{s}"))
        aggs.append(F.count_if(stage_idx == F.lit(i)).alias(f"rejected.{s}"))
    wide = gated.withColumn("_stage_idx", stage_idx.cast("int")).groupBy(*by).agg(*aggs)
    metrics = ["fetched", "accepted", "dead_lettered"] + [f"{k}.{s}" for s in GATE_STAGES for k in ("passed", "rejected")]
    renamed = wide.select(*by, *[F.col(f"`{m}`").cast("long").alias(m.replace(".", "__")) for m in metrics])
    long = _long_format(renamed, by, [m.replace(".", "__") for m in metrics])
    return long.withColumn("metric", F.regexp_replace("metric", "__", "."))


def freshness_report(fresh: DataFrame, stale_after_s: int = 300, skew_tolerance_s: int = 5, by: list[str] | None = None) -> DataFrame:
    """Missing, malformed, future and stale creation times; age and skew summaries (microseconds)."""
    by = by or []
    stale = stale_after_s * 1_000_000
    tol = skew_tolerance_s * 1_000_000
    aged = F.col("created_at").isNotNull()
    return fresh.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("created_at").isNull()).alias("missing"),
        F.count_if(F.col("header_malformed")).alias("malformed"),
        F.count_if(F.col("clock_skew_us") > tol).alias("future"),
        F.count_if(F.col("age_at_receive_us") >= stale).alias("stale_at_receive"),
        F.count_if(F.col("age_at_store_us") >= stale).alias("stale_at_store"),
        F.count_if(aged).alias("aged"),
        F.min(F.when(aged, F.col("age_at_receive_us"))).alias("age_min_us"),
        F.max(F.when(aged, F.col("age_at_receive_us"))).alias("age_max_us"),
        F.sum(F.when(aged, F.col("age_at_receive_us"))).cast("long").alias("age_sum_us"),
        F.count_if(F.col("clock_skew_us") > 0).alias("skewed"),
        F.max(F.when(F.col("clock_skew_us") > 0, F.col("clock_skew_us"))).alias("skew_max_us"),
    )


@dataclass(frozen=True)
class FamilyRule:
    """``label`` is a fixed name, ``"redacted"``, ``"sha256"`` (hash of the subject) or ``"subject"``."""

    pattern: str
    label: str
    mode: str = "fixed"


@dataclass(frozen=True)
class FamilyPolicy:
    allow: tuple[FamilyRule, ...] = ()
    deny: tuple[str, ...] = ()
    max_labels: int = 20
    overflow: str = "other"  # other | drop | error


def family_label(policy: FamilyPolicy, subject: Column | None = None) -> Column:
    """Privacy-safe label of a subject, or null when denied."""
    subject = F.col("subject") if subject is None else subject
    denied = F.lit(False)
    for p in policy.deny:
        denied = denied | subject_matches(subject, p)
    chain = None
    for r in policy.allow:
        if r.mode == "sha256":
            val = F.concat(F.lit("sha256_"), F.substring(F.sha2(F.encode(subject, "UTF-8"), 256), 1, 16))
        elif r.mode == "subject":
            val = subject
        elif r.mode == "redacted":
            val = F.lit("redacted")
        else:
            val = F.lit(r.label)
        cond = subject_matches(subject, r.pattern)
        chain = F.when(cond, val) if chain is None else chain.when(cond, val)
    allowed = F.lit(None).cast("string") if chain is None else chain
    return F.when(~denied, allowed)


def subject_family_counts(df: DataFrame, policy: FamilyPolicy) -> DataFrame:
    """Messages per family label; the first ``max_labels`` labels by arrival keep their name.

    Work is on per-label aggregates: the top labels come from a distributed top-k and are a bounded
    (``max_labels``) broadcast side.
    """
    labelled = df.select(family_label(policy).alias("label"), "arrival")
    per_label = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("messages"), F.min("arrival").alias("first_arrival"))
    allowed = per_label.filter(F.col("label").isNotNull())
    top = allowed.orderBy("first_arrival", "label").limit(policy.max_labels).select("label", F.lit(True).alias("kept"))
    marked = allowed.join(F.broadcast(top), "label", "left")
    kept = marked.filter(F.col("kept").isNotNull()).select("label", "messages")
    if policy.overflow == "error":
        over = marked.filter(F.col("kept").isNull()).limit(1).count()
        if over:
            raise ValueError("more subject family labels than allowed")
    parts = [kept]
    if policy.overflow == "other":
        other = marked.filter(F.col("kept").isNull()).agg(F.sum("messages").cast("long").alias("messages"))
        parts.append(other.select(F.lit("other").alias("label"), "messages"))
    denied = per_label.filter(F.col("label").isNull()).select(F.lit("denied").alias("label"), F.col("messages"))
    parts.append(denied)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("messages").isNotNull() & (F.col("messages") > 0))


def summarize_metrics(samples: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counters sum, gauges keep the latest value, observations give count/sum/min/max/last rows.

    Input rows must already be de-duplicated; null and NaN values are ignored.
    """
    by = by or []
    s = samples.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    latest = F.max_by("value", F.struct("recorded_at", "sample_id"))
    agg = s.groupBy(*by, "name", "kind").agg(
        F.sum("value").alias("sum"),
        F.count(F.lit(1)).cast("double").alias("count"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        latest.alias("last"),
    )
    counters = agg.filter(F.col("kind") == "counter").select(*by, F.col("name").alias("metric"), "kind", F.col("sum").alias("value"))
    gauges = agg.filter(F.col("kind") == "gauge").select(*by, F.col("name").alias("metric"), "kind", F.col("last").alias("value"))
    obs = agg.filter(F.col("kind") == "observation").select(
        *by, "name", "kind",
        F.explode(
            F.array(*[
                F.struct(F.lit(stat).alias("stat"), F.col(stat).cast("double").alias("value"))
                for stat in ("count", "sum", "min", "max", "last")
            ])
        ).alias("s"),
    ).select(*by, F.concat(F.col("name"), F.lit("."), F.col("s.stat")).alias("metric"), "kind", F.col("s.value").alias("value"))
    return counters.unionByName(gauges).unionByName(obs)


def glob_regex(glob: str) -> str:
    import re

    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)\\A" + "".join(out) + "\\z"


@dataclass(frozen=True)
class SharePolicy:
    """Nothing passes by default; deny wins over allow."""

    allow: tuple[str, ...] = ()
    deny: tuple[str, ...] = ()
    include_observations: bool = False
    allowed_label_keys: tuple[str, ...] | None = None  # None: labelled rows never pass


def _name_matches(name: Column, patterns: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in patterns:
        if "*" in p or "?" in p:
            cond = cond | name.rlike(glob_regex(p))
        else:
            cond = cond | (name == F.lit(p))
    return cond


def shareable_metrics(samples: DataFrame, policy: SharePolicy) -> DataFrame:
    """Metric rows that may leave the system under ``policy``."""
    name = F.col("name")
    cond = _name_matches(name, policy.allow) & ~_name_matches(name, policy.deny)
    if not policy.include_observations:
        cond = cond & (F.col("kind") != "observation")
    keys = F.map_keys(F.coalesce(F.col("labels"), F.create_map().cast("map<string,string>")))
    if policy.allowed_label_keys is None:
        label_ok = F.size(keys) == 0
    else:
        ok = F.array(*[F.lit(k) for k in policy.allowed_label_keys])
        label_ok = F.size(F.array_except(keys, ok)) == 0
    return samples.filter(cond & label_ok)
