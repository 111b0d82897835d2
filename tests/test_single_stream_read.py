"""De-duplication reads its stream once, with and without keys in the rows."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventledger.streaming.dedup import deduplicate_stream


def test_deduplication_reads_each_row_once(spark, tmp_path):
    schema = T.StructType().add("arrival", "long").add("idempotency_key", "string").add("received_at", "timestamp")
    rows = spark.range(60).select(F.col("id").alias("arrival"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("k"), F.col("id") % 10)).alias("idempotency_key"),
                                  F.timestamp_seconds(F.col("id")).alias("received_at"))
    rows.write.parquet(f"{tmp_path}/log")
    kept = []
    query = deduplicate_stream(spark.readStream.schema(schema).parquet(f"{tmp_path}/log"), buckets=4).writeStream.foreachBatch(
        lambda df, _: kept.extend(r.arrival for r in df.collect())).option("checkpointLocation", f"{tmp_path}/checkpoint").start()
    try:
        query.processAllAvailable()
        assert sum(p["numInputRows"] for p in query.recentProgress) == 60
    finally:
        query.stop()
    first = {}
    for i in range(60):
        if i % 3:
            first.setdefault(i % 10, i)
    assert sorted(kept) == sorted([*range(0, 60, 3), *first.values()])
