"""A keyed Parquet table with atomic, idempotent batch merges.

Layout under ``root``::

    data/v{version}-{attempt}/bucket={b}/*.parquet   rows of bucket b, as rewritten by that version
    _manifest/{version:010d}.json                    which data folder holds each bucket, last batch id

A bucket is a hash of the bucket keys, optionally combined with a range of an increasing key (stream
sequences), so that a batch of new messages touches only the newest ranges.  A merge rewrites only the
buckets that the batch touches into a fresh folder, then publishes the new
manifest by renaming a temporary file to the next version's name; a rename onto an existing name fails,
so two writers cannot both publish a version.  Readers take the highest version: they see the old or the
new table, never a mix.  The manifest records the last applied batch id, so replaying a batch after a
failure is a no-op.  Nothing is ever deleted or overwritten; an abandoned attempt's folder is simply not
referenced.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _FS:
    """Minimal Hadoop FileSystem access (works for local, HDFS and object-store paths)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def publish(self, tmp: str, final: str) -> None:
        """Rename ``tmp`` (made by this run) to ``final``; fails when ``final`` already exists."""
        if self.fs.exists(self.path(final)) or not self.fs.rename(self.path(tmp), self.path(final)):
            raise OSError(f"could not publish {final}: another writer published it first")

    def list_names(self, folder: str, suffix: str) -> list[str]:
        if not self.fs.exists(self.path(folder)):
            return []
        return [st.getPath().getName() for st in self.fs.listStatus(self.path(folder)) if st.getPath().getName().endswith(suffix)]


class KeyedTable:
    """A Parquet table keyed on ``keys`` and split into ``buckets`` by key hash."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], buckets: int = 64,
                 bucket_keys: list[str] | None = None, range_key: str | None = None, range_size: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.bucket_keys = bucket_keys or keys  # a prefix of the key may be enough to place rows
        self.buckets = buckets
        # With a range key, rows are placed by (hash of the bucket keys, range of the range key): a log
        # whose sequences grow then touches only its newest ranges, so a batch rewrites little.
        self.range_key = range_key
        self.range_size = range_size
        self.fs = _FS(spark, self.root)

    # ---------------------------------------------------------------- manifest
    def manifest(self) -> dict:
        names = [n for n in self.fs.list_names(f"{self.root}/_manifest", ".json") if n[:10].isdigit()]
        if not names:
            return {"version": 0, "batch_id": None, "buckets": {}, "bucket_count": self.buckets}
        m = json.loads(self.fs.read_text(f"{self.root}/_manifest/{max(names)}"))
        # the placement is fixed when the table is created; a reopened table keeps it
        self.buckets = int(m.get("bucket_count", self.buckets))
        self.range_size = m.get("range_size", self.range_size)
        return m

    def _publish(self, manifest: dict) -> None:
        tmp = f"{self.root}/_manifest/.{manifest['version']:010d}-{uuid.uuid4().hex}.tmp"
        self.fs.write_text(tmp, json.dumps(manifest, sort_keys=True))
        self.fs.publish(tmp, f"{self.root}/_manifest/{manifest['version']:010d}.json")

    # ---------------------------------------------------------------- reading
    def _bucket_paths(self, manifest: dict, buckets: list[int] | None = None) -> list[str]:
        out = []
        for b, v in sorted(manifest["buckets"].items(), key=lambda kv: int(kv[0])):
            if buckets is not None and int(b) not in buckets:
                continue
            out.append(f"{self.root}/data/{v}/bucket={b}")
        return out

    def read(self, buckets: list[int] | None = None, manifest: dict | None = None) -> DataFrame:
        m = self.manifest() if manifest is None else manifest
        paths = self._bucket_paths(m, buckets)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    def bucket_of(self) -> F.Column:
        hashed = F.pmod(F.xxhash64(*[F.col(k) for k in self.bucket_keys]), F.lit(self.buckets)).cast("long")
        if self.range_key is None:
            return hashed
        ranged = F.coalesce(F.floor(F.col(self.range_key) / F.lit(self.range_size)).cast("long"), F.lit(0).cast("long"))
        return hashed * F.lit(1_000_000_000_000).cast("long") + ranged

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into (at most ``buckets`` values)."""
        return sorted(r[0] for r in rows.select(self.bucket_of().alias("_b")).distinct().collect())

    # ---------------------------------------------------------------- writing
    def merge_batch(self, batch_id: int, incoming: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Apply one batch: ``combine(current_rows_of_touched_buckets, incoming)`` gives their new rows.

        Returns False when the batch was already applied (idempotent replay).
        """
        m = self.manifest()
        if m["batch_id"] is not None and batch_id <= m["batch_id"]:
            return False
        inc = incoming.withColumn("_bucket", self.bucket_of())
        touched = self.buckets_of(incoming)
        version = m["version"] + 1
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        if touched:
            current = self.read(touched, m)
            merged = combine(current, inc.drop("_bucket")).select(*self.schema.fieldNames())
            out = merged.withColumn("bucket", self.bucket_of())
            out.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/data/{folder}")
        buckets = dict(m["buckets"])
        for b in touched:
            buckets[str(b)] = folder
        self._publish({"version": version, "batch_id": batch_id, "buckets": buckets, "bucket_count": self.buckets,
                       "range_size": self.range_size})
        return True


class AppendTable:
    """An append-only Parquet table whose batches are idempotent.

    Each attempt writes a fresh folder ``attempts/{batch_id}-{attempt}``; the batch is committed by
    creating ``_committed/{batch_id:020d}`` naming that attempt, which succeeds once.  A replayed batch
    whose commit exists writes nothing; readers only see committed attempts.  Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FS(spark, self.root)

    def has(self, batch_id: int) -> bool:
        return self.fs.exists(f"{self.root}/_committed/{batch_id:020d}")

    def append_batch(self, batch_id: int, rows: DataFrame, kind: str = "", options: dict[str, str] | None = None) -> bool:
        """Write and commit one batch; False when it was committed before.

        ``kind``, a word that names what the rows are, can be told from ``kinds`` without reading them.  ``options`` are
        those of the Parquet writer.
        """
        marker = f"{self.root}/_committed/{batch_id:020d}"
        if self.has(batch_id):
            return False
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}{kind and '-'}{kind}"
        rows.write.mode("errorifexists").options(**(options or {})).parquet(f"{self.root}/attempts/{attempt}")
        tmp = f"{self.root}/_committed/.{batch_id:020d}-{uuid.uuid4().hex}.tmp"
        self.fs.write_text(tmp, attempt)
        self.fs.publish(tmp, marker)
        return True

    def append_next(self, rows: DataFrame) -> None:
        """Append ``rows`` as the next free batch; without rows, only a new table gets one, which holds its columns."""
        batches = self.batches()
        if not batches or not rows.isEmpty():
            self.append_batch(max(batches, default=-1) + 1, rows)

    def append_new(self, rows: DataFrame, keys: list[str]) -> None:
        """Append the rows whose ``keys``, never null, no earlier batch holds: a repeated run adds nothing."""
        if self.batches():
            rows = rows.join(self.read(rows.select(*keys).schema).select(*keys).distinct(), keys, "left_anti").select(*rows.columns)
        self.append_next(rows)

    def batches(self) -> list[int]:
        return sorted(int(n) for n in self.fs.list_names(f"{self.root}/_committed", "") if n.isdigit())

    def attempts(self, only: list[int] | None = None) -> dict[int, str]:
        """The folder of each committed batch, or of those in ``only``."""
        return {b: self.fs.read_text(f"{self.root}/_committed/{b:020d}").strip() for b in (self.batches() if only is None else only)}

    def kinds(self, only: list[int] | None = None) -> dict[int, str]:
        """The ``kind`` that each batch was written with."""
        return {b: "".join(a.split("-", 2)[2:]) for b, a in self.attempts(only).items()}

    def read(self, schema: T.StructType | None = None, only: list[int] | None = None) -> DataFrame:
        """The rows of all committed batches, or of those in ``only``, with their ``batch_id``."""
        attempts = self.attempts(only).values()
        if not attempts:
            empty = T.StructType(list((schema or T.StructType()).fields) + [T.StructField("batch_id", T.LongType())])
            return self.spark.createDataFrame([], empty)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        paths = [f"{self.root}/attempts/{a}" for a in attempts]
        return reader.parquet(*paths).withColumn(
            "batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"/attempts/([0-9]+)-", 1).cast("long")
        )
