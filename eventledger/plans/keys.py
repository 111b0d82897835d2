"""Key-management reports: which keys protect spooled records and sign incoming messages.

Both help plan a key rotation: records under retired or unknown keys cannot be replayed until they are
re-keyed, and signatures under a key about to be retired show which publishers still use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.operators.gates import verify_signatures
from eventledger.operators.protect import CIPHER_SCHEMA
from eventledger.plans import settings
from eventledger.plans.common import envelopes, table
from eventledger.functions.subjects import subject_matches_any


def _key_state(kr_alias: str) -> F.Column:
    return (
        F.when(F.col(f"{kr_alias}_id").isNull(), F.lit("unknown"))
        .when(F.col(f"{kr_alias}_retired").isNotNull(), F.lit("retired"))
        .otherwise(F.lit("active"))
    )


def spool_key_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Encrypted spool records per key id and key state (active, retired, unknown), with age range."""
    spool = table(spark, base, "spool_records").filter(F.col("encrypted"))
    kid = F.from_json(F.col("encrypted_record"), CIPHER_SCHEMA)["key_id"]
    kr = table(spark, base, "keyring").filter(F.col("purpose") == "encryption").select(
        F.col("key_id").alias("_k_id"), F.col("retired_at").alias("_k_retired")
    )
    rows = spool.withColumn("key_id", kid).join(kr, F.col("key_id") == F.col("_k_id"), "left")
    return rows.groupBy("key_id", _key_state("_k").alias("key_state")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("spooled_at_epoch_ns").alias("oldest_spooled_at_epoch_ns"),
        F.max("spooled_at_epoch_ns").alias("newest_spooled_at_epoch_ns"),
    )


def signature_key_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per named signing key: signed messages, accepted and rejected ones, first and last receive time."""
    patterns = [r.pattern for r in settings.SIGNATURE_POLICY.rules]
    env = envelopes(spark, base).filter(subject_matches_any(F.col("subject"), patterns))
    checked = verify_signatures(env, table(spark, base, "keyring"), settings.SIGNATURE_POLICY)
    kid = F.try_element_at(F.col("header_index"), F.lit(settings.SIGNATURE_POLICY.key_id_header.lower()))
    kr = table(spark, base, "keyring").filter(F.col("purpose") == "signing").select(
        F.col("key_id").alias("_k_id"), F.col("retired_at").alias("_k_retired")
    )
    rows = checked.withColumn("key_id", kid).join(kr, F.col("key_id") == F.col("_k_id"), "left")
    return rows.groupBy("key_id", _key_state("_k").alias("key_state")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("signature_reason").isNull()).alias("accepted"),
        F.count_if(F.col("signature_reason").isNotNull()).alias("rejected"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the spool key inventory returns.

SPOOL_KEY_INVENTORY_SQL = """
WITH s AS (
  SELECT CASE WHEN json_valid(encrypted_record) THEN json_extract_string(encrypted_record, '$.key_id') END AS key_id,
         spooled_at_epoch_ns
  FROM spool_records WHERE encrypted
), k AS (SELECT key_id, retired_at FROM keyring WHERE purpose = 'encryption')
SELECT s.key_id,
       CASE WHEN k.key_id IS NULL THEN 'unknown' WHEN k.retired_at IS NOT NULL THEN 'retired' ELSE 'active' END AS key_state,
       COUNT(*) AS records,
       MIN(spooled_at_epoch_ns) AS oldest_spooled_at_epoch_ns,
       MAX(spooled_at_epoch_ns) AS newest_spooled_at_epoch_ns
FROM s LEFT JOIN k ON s.key_id = k.key_id
GROUP BY 1, 2
"""
