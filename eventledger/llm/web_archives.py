"""Web archives: WARC records in ZIP packages, written once and read back by byte range.

A package holds ``archive/data.warc.gz``, whose records are gzip members of their own, and ``indexes/index.jsonl`` with
the place of each; both are stored, not compressed again.  The reader parses the central directory (ZIP64 too), finds
where a member's bytes lie, and reads records by range, so nothing is extracted.  Packages live in a folder that all
executors share, opened through its URI.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventledger.llm.tables import read, shared_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: A new package is begun after so many payload bytes.
PACKAGE_BYTES = 32 << 20
#: Neighbouring records are fetched together up to so many bytes.
RANGE_BYTES = 4 << 20
_ID = "urn:x-page:"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder's or file's URI."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header with the full length, but not the payload."""
    again = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if again else payload
    target = re.sub("[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if again else 'response'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_SAME}"] if again else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict[str, object]:
    """Page, length, digest, kind and payload of a record; the digest of a response is taken from its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, written = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or digest(payload) != written):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        value = fields.get(name, "").strip("<>").removeprefix(_ID)
        return int(value) if value else None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": length,
        "payload_digest": written,
        "record_type": kind,
        "refers_to": page("WARC-Refers-To"),
        "payload": payload if kind == "response" else None,
    }


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """First byte and length of every stored member of a ZIP package, from its central directory."""

    def at(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_start = max(0, size - 65_557)
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    entries, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":  # locator of the ZIP64 end record
        (wide_end,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        entries, length, start = struct.unpack("<QQQ", at(wide_end, 56)[32:56])
    directory, members, p = at(start, length), {}, 0
    for _ in range(entries):
        method, packed, full, name_n, extra_n, comment_n, offset = struct.unpack("<10xH8xIIHHH8xI", directory[p : p + 46])
        name = directory[p + 46 : p + 46 + name_n].decode()
        extra = directory[p + 46 + name_n : p + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + n :]
        if method == 0:
            name_here, extra_here = struct.unpack("<HH", at(offset + 26, 4))
            members[name] = (offset + 30 + name_here + extra_here, packed)
        p += 46 + name_n + extra_n + comment_n
    return members


def read_package(file: BinaryIO, size: int) -> Iterator[dict[str, object]]:
    """The records of a package, fetched by the ranges in its index."""
    members = stored_members(file, size)
    start, length = members[INDEX]
    file.seek(start)
    places = [(x["offset"], x["length"]) for x in map(json.loads, file.read(length).splitlines())]
    base, i = members[RECORDS][0], 0
    while i < len(places):
        j, first = i, places[i][0]
        while j < len(places) and (j == i or places[j][0] + places[j][1] - first <= RANGE_BYTES):
            j += 1
        file.seek(base + first)
        together = file.read(places[j - 1][0] + places[j - 1][1] - first)
        for offset, n in places[i:j]:
            yield parse_record(zlib.decompress(together[offset - first : offset - first + n], 31))
        i = j


class Package:
    """A package being written under a name of its own."""

    def __init__(self, folder: str):
        store, path = open_store(folder)
        self.name = f"{uuid.uuid4().hex}.zip"
        self.file = store.open_output_stream(f"{path}/{self.name}")
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(RECORDS, "w", force_zip64=True)
        self.index, self.size, self.payload = [], 0, 0

    def add(self, raw: bytes) -> None:
        packer = zlib.compressobj(3, wbits=31)
        packed = packer.compress(raw) + packer.flush()
        self.member.write(packed)
        self.index.append(json.dumps({"offset": self.size, "length": len(packed)}))
        self.size += len(packed)
        self.payload += len(raw)

    def close(self) -> tuple[str, int]:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.file.close()
        return self.name, len(self.index)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``; returns the packages (``name``, ``records``).

    Of equal payloads of at least ``least_bytes`` the one with the smallest page_id is a response and others revisit it;
    exact repeats of that row are responses too, and so are rows without page_id.  A null payload counts as empty.
    The list of packages is itself written to ``folder``, so a package of a lost or repeated task is never listed.
    """
    spark = pages.sparkSession
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    keyed = rows.withColumn("_key", F.sha2("payload", 256))
    shared = keyed.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("_key")
    firsts = shared.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.when((F.octet_length("payload") >= least_bytes) & (F.col("page_id") > F.col("first")), F.col("first"))
    marked = keyed.join(firsts, "_key", "left").select("page_id", "url", "payload", again.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                package = package or Package(folder)
                page_id, url, payload, first = (batch.column(c)[i].as_py() for c in range(4))
                package.add(record(page_id, url, payload, first, date))
                if package.payload >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.string()), pa.array([c for _, c in done], pa.int64())], names=["name", "records"])

    store, path = open_store(folder)
    store.create_dir(path)
    marked.mapInArrow(write, "name string, records long").write.parquet(f"{folder}/packages.parquet")
    return spark.read.parquet(f"{folder}/packages.parquet")


def read_archives(packages: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records of the listed packages, with their payloads (null for revisits) if ``payload``."""
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", payload binary" if payload else ""
    names = [f.split()[0] for f in schema.split(", ")]

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
        store, path = open_store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{path}/{name}") as file:
                    rows, held = [], 0
                    for row in read_package(file, file.size()):
                        held += len(row["payload"] or b"") if payload else 0
                        rows.append(row)
                        if not payload:
                            row["payload"] = None
                        if len(rows) >= 5000 or held >= RANGE_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names=names)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names=names)

    return packages.select("name").repartition(max(1, packages.count())).mapInArrow(load, schema)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every crawled page, then list what the archives hold: length, digest, and what a repeated page refers to."""
    store = shared_folder(spark, "web-archives")
    return read_archives(write_archives(read(spark, folder, "pages"), store), store, payload=False).drop("url")
