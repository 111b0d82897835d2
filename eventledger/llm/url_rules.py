"""URL filtering by host and path rules, and by token combinations mined from the URLs those rules decide.

FP-growth finds combinations of host labels, path segments and query keys that go with one verdict.  Rules pruned by
support, confidence and redundancy then judge every other URL: each rule is filed under its rarest token, and a URL
looks up its own tokens there.  Everything is DataFrame code.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.tables import read

#: Verdict, host and path prefix.  A rule fits its host and all subdomains.
HOST_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
DEFAULT_VERDICT = "allow"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Lower-cased host, path and query; all empty for null and for a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)


def host_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule as ``host/path`` text, and its verdict; nulls where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, name, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        rule, verdict = F.when(fits, name + prefix).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def tokens(host: Column, path: Column, query: Column) -> Column:
    """Distinct tokens of a URL; digits are folded, so page numbers don't make tokens of their own."""

    def named(prefix: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(prefix), F.regexp_replace(x, "[0-9]+", "0")))

    keys = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_sort(F.array_distinct(F.concat(named("host:", F.split(host, "\\.")), named("path:", F.split(path, "[/.]")), named("query:", keys))))


def stand_ins(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> dict[str, str]:
    """Frequent tokens that stand in exactly the URLs of another one, and that one.

    Tokens that always come together would make a rule of every subset of them.  Whether two have the same URLs shows in
    the number and the summed hashes of these.  The result has fewer entries than a URL has tokens on average, divided by
    ``min_support``.
    """
    rows = labelled.count()
    hashes = [F.xxhash64("tokens", F.lit(seed)).cast("decimal(38,0)").alias(f"h{seed}") for seed in (1, 2)]
    seen = labelled.select(F.explode("tokens").alias("token"), *hashes).groupBy("token").agg(F.count("*").alias("many"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2"))
    alike = seen.where(F.col("many") >= min_support * rows).groupBy("many", "h1", "h2").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return {token: row["tokens"][0] for row in alike.where(F.size("tokens") > 1).collect() for token in row["tokens"][1:]}


def stand_for(tokens: Column, others: dict[str, str]) -> Column:
    """The tokens with those in ``others`` replaced by the one that they always come with."""
    if not others:
        return tokens
    found = F.map_from_arrays(F.array(*map(F.lit, others)), F.array(*map(F.lit, others.values())))
    return F.array_sort(F.array_distinct(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(found, t), t))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (``needs``, ``filed_under``, ``says``, ``confidence``, ``support``) from rows of ``tokens`` and ``label``.

    A rule is dropped when another one with fewer tokens says the same with at least its confidence.  Tokens that always
    come together should be one token (see ``stand_ins``), as every combination of frequent ones is counted.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("label:"), F.col("label"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("label:") & ~F.exists("antecedent", lambda x: x.startswith("label:"))).select(
        F.array_sort("antecedent").alias("needs"), F.expr("substring(consequent[0], 7)").alias("says"), "confidence", "support"
    )
    by_token = rules.withColumn("token", F.explode("needs"))
    shorter = by_token.select("token", "says", F.col("needs").alias("_needs"), F.col("confidence").alias("_confidence"))
    redundant = by_token.join(shorter, ["token", "says"]).where(
        (F.size("_needs") < F.size("needs")) & (F.size(F.array_except("_needs", "needs")) == 0) & (F.col("_confidence") >= F.col("confidence"))
    )
    rules = rules.join(redundant.select("needs", "says").distinct(), ["needs", "says"], "left_anti")
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = rules.select("*", F.explode("needs").alias("token")).join(frequency, "token").groupBy("needs", "says", "confidence", "support")
    return rarest.agg(F.min(F.struct("freq", "token")).alias("_rarest")).select("needs", F.col("_rarest.token").alias("filed_under"), "says", "confidence", "support")


def judge_urls(
    pages: DataFrame, url: str = "url", rules: list[tuple[str, str, str]] | None = None, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` to every row.

    Where a host rule fits, its verdict stands and ``confidence`` is null.  Elsewhere the mined rule of the highest
    confidence, then support, decides; of equal ones, blocking wins.  URLs that no rule fits, null ones and all URLs of
    a table without labelled ones get ``DEFAULT_VERDICT``.  Input columns named like a result are replaced.
    """
    host, path, query = url_parts(F.col("_url"))
    page = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict", "confidence")])
    parts = pages.select(page.alias("page"), F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("_url"))
    parts = parts.select("page", host.alias("host"), path.alias("path"), query.alias("query"))
    rule, verdict = host_rule(F.col("host"), F.col("path"), HOST_RULES if rules is None else rules)
    judged = parts.withColumns({"rule": rule, "label": verdict, "tokens": tokens(F.col("host"), F.col("path"), F.col("query"))})
    labelled = judged.where(F.col("label").isNotNull()).select("tokens", "label")
    columns = [F.col(f"page.`{c}`") for c in judged.schema["page"].dataType.names[1:]] + [F.col("host"), F.col("path"), F.col("rule")]
    if labelled.isEmpty():
        return judged.select(*columns, F.lit(DEFAULT_VERDICT).alias("verdict"), F.lit(None).cast("double").alias("confidence"))
    others = stand_ins(labelled, min_support)
    judged = judged.withColumn("tokens", stand_for(F.col("tokens"), others))
    mined = mine_rules(labelled.withColumn("tokens", stand_for(F.col("tokens"), others)), min_support, min_confidence)
    sets = judged.where(F.col("label").isNull()).select("tokens").distinct()
    found = (
        sets.withColumn("filed_under", F.explode("tokens"))
        .join(mined, "filed_under")
        .where(F.size(F.array_except("needs", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", "says")).alias("mined"))
    )
    return judged.join(found, "tokens", "left").select(
        *columns,
        F.coalesce("label", "mined.says", F.lit(DEFAULT_VERDICT)).alias("verdict"),
        F.when(F.col("label").isNull(), F.col("mined.confidence")).alias("confidence"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every crawled page's URL, to decide which pages enter the corpus."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "confidence")
