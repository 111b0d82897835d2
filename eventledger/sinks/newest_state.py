"""The newest message per business key, kept over batches in any order.

A batch stores one small row per key and stream position, so late batches, redeliveries and repeated runs can't turn
newer state back, and distinct positions stay countable.  Readers take the greatest position of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.functions.subjects import subject_matches
from eventledger.operators.keys import with_business_key
from eventledger.operators.merge import first_per_key
from eventledger.sinks.table import AppendTable

POSITION = ["stream", "business_key", "stream_sequence"]
VALUES = ["arrival", "subject", "payload_sha256"]
_SCHEMA = (
    T.StructType().add("stream", "string").add("business_key", "string").add("stream_sequence", "long")
    .add("arrival", "long").add("subject", "string").add("payload_sha256", "string")
)


class NewestPerKey:
    """A destination for ingest: state of the messages under ``pattern`` by the value at ``path`` in their bodies."""

    def __init__(self, spark: SparkSession, root: str, pattern: str, path: str):
        self.pattern, self.path = pattern, path
        self.positions = AppendTable(spark, f"{root}/positions")

    def next_batch(self) -> int:
        """A batch id that was not used yet."""
        return max(self.positions.batches(), default=-1) + 1

    def judge(self, rows: DataFrame) -> DataFrame:
        """Messages with a key but without a stream position are refused; those without a key are no state and are passed over."""
        keyed = with_business_key(rows, self.path).drop("business_key_reason")
        keyed = keyed.withColumn("business_key", F.when(subject_matches(F.col("subject"), self.pattern), F.col("business_key")))
        no_position = F.col("stream").isNull() | F.col("stream_sequence").isNull()
        return keyed.withColumn("sink_reason", F.when(F.col("business_key").isNotNull() & no_position, F.lit("stream_metadata_missing")))

    def write(self, batch_id: int, rows: DataFrame) -> bool:
        state = rows.where(F.col("business_key").isNotNull()).withColumn("payload_sha256", F.col("sha256"))
        return self.positions.append_batch(batch_id, first_per_key(state, POSITION, ["arrival"], [*POSITION, *VALUES]))

    def read(self) -> DataFrame:
        """One row per stream and key: the first delivery of its greatest position, and the number of its ``positions``."""
        each = first_per_key(self.positions.read(_SCHEMA), POSITION, ["arrival"], [*POSITION, *VALUES])
        newest = F.max_by(F.struct("subject", "stream_sequence", "arrival", "payload_sha256"), "stream_sequence")
        return each.groupBy("stream", "business_key").agg(newest.alias("_row"), F.count("*").alias("positions")).select("stream", "business_key", "_row.*", "positions")
