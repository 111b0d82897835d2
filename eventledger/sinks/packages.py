"""Packages of stored events for outside review: files with payloads, metadata and evidence, and a manifest that proves them.

Events of a package are cut into parts of a bounded size, so one very large package is written by many tasks.  Files are
named by what they hold and never change.  The manifest lists every file with its SHA-256 and is written last; a package
is what a manifest lists, so it appears whole or not at all, and a repeated run writes nothing new.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 32 << 20
KINDS = ("payloads", "metadata", "evidence")
FILES = "package string, kind string, file string, sha256 string, events long"


def ordered_digests(hashes: DataFrame) -> DataFrame:
    """``package_sha256`` per package: of its distinct ``record_hash`` texts in ascending order, a line feed after each.

    The texts of a package pass through one task in order, which holds one digest and no texts.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package, digest = None, hashlib.sha256()
        for frame in frames:
            done = []
            for name, texts in frame.groupby("package", sort=False)["record_hash"]:
                if name != package:
                    if package is not None:
                        done.append((package, digest.hexdigest()))
                    package, digest = name, hashlib.sha256()
                digest.update("".join(f"{t}\n" for t in texts).encode())
            yield pd.DataFrame(done, columns=["package", "package_sha256"])
        if package is not None:
            yield pd.DataFrame([(package, digest.hexdigest())], columns=["package", "package_sha256"])

    distinct = hashes.select("package", "record_hash").distinct()
    return distinct.repartition("package").sortWithinPartitions("package", "record_hash").mapInPandas(run, "package string, package_sha256 string")


def write_parts(events: DataFrame, client_factory: Callable[[], object]) -> DataFrame:
    """Write the lines of ``events`` (``package``, ``record_key`` and a JSON text per kind); returns the files of each package."""
    size = sum((F.octet_length(kind) for kind in KINDS), F.lit(0)).cast("long")
    parts = events.groupBy("package").agg(F.ceil(F.sum(size) / PART_BYTES).alias("_parts"))
    placed = events.join(parts, "package").withColumn("part", F.pmod(F.xxhash64("record_key"), F.greatest("_parts", F.lit(1))))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, at, lines = client_factory(), None, {kind: [] for kind in KINDS}

        def close() -> list[tuple]:
            made = []
            for kind in KINDS if at else ():
                body = "".join(f"{line}\n" for line in lines[kind]).encode()
                digest = hashlib.sha256(body).hexdigest()
                file = f"{at[0]}/{kind}-{digest[:32]}.jsonl"
                client.put_if_absent(file, body)
                made.append((at[0], kind, file, digest, len(lines[kind])))
                lines[kind].clear()
            return made

        for frame in frames:
            done = []
            for row in frame.itertuples(index=False):
                if at != (row.package, row.part):
                    done += close()
                    at = (row.package, row.part)
                for kind in KINDS:
                    lines[kind].append(getattr(row, kind))
            yield pd.DataFrame(done, columns=columns)
        yield pd.DataFrame(close(), columns=columns)

    columns = [c.split(" ")[0] for c in FILES.split(", ")]
    ordered = placed.select("package", "part", "record_key", *KINDS).repartition("package", "part").sortWithinPartitions("package", "part", "record_key", *KINDS)
    return ordered.mapInPandas(run, FILES).checkpoint()  # written once, however often the list is read


def write_manifests(files: DataFrame, summaries: DataFrame, client_factory: Callable[[], object]) -> DataFrame:
    """Complete each package with a manifest of its files and its summary; returns ``package, manifest``."""
    listed = files.groupBy("package").agg(F.to_json(F.array_sort(F.collect_list(F.struct("file", "sha256", "events", "kind")))).alias("files"))
    whole = listed.join(summaries.select("package", F.to_json(F.struct(*[c for c in summaries.columns if c != "package"])).alias("summary")), "package")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for frame in frames:
            names = []
            for row in frame.itertuples(index=False):
                text = json.dumps({"files": json.loads(row.files), "package": row.package, "summary": json.loads(row.summary)}, sort_keys=True).encode()
                names.append(f"{row.package}/manifest-{hashlib.sha256(text).hexdigest()[:32]}.json")
                client.put_if_absent(names[-1], text)
            yield pd.DataFrame({"package": frame["package"], "manifest": names})

    return whole.mapInPandas(run, "package string, manifest string").checkpoint()


def broken_files(manifest: str, client: object) -> list[str]:
    """Files of a package that are missing or differ from its manifest."""
    listed = json.loads(client.get(manifest))["files"]
    return [f["file"] for f in listed if not client.exists(f["file"]) or hashlib.sha256(client.get(f["file"])).hexdigest() != f["sha256"]]
