"""Writes pages as WARC archives, in files that are the same on every run, and reads them back.

Records are sorted by page id in shards of neighbouring ids. Shard limits come
from a sample of pages drawn by a hash of their ids, weighted by size, so they
do not depend on how the table is partitioned. A task writes a shard to one
file after the other, each closed once its compressed size reaches a limit.
Every record is a gzip member of its own, with new headers and digests. A file
gets its name when it is complete, and counts only once the manifest names it;
what a lost task leaves behind is in no manifest.

Of pages with the same payload of at least ``LEAST_SHARED`` bytes, the one with
the smallest id is stored as a response; the others are revisit records that
refer to it.

Defined results for odd rows: a null html is an empty payload; a null url is
replaced by the page's record id; pages that share an id and a payload are
written alike; pages without an id are always responses.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED = 100
SAMPLED_PAGES = 20_000
SLICES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def storage(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder that all machines share."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record; a revisit of page ``first`` has the headers of its response, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    target = re.sub(r"\s", "%20", url) if url else record_id(page_id)[1:-1]
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        *([] if first is None else [f"WARC-Refers-To: {record_id(first)}", f"WARC-Profile: {PROFILE}"]),
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


class ShardFiles:
    """The files of one shard, rolled by compressed size."""

    def __init__(self, root: str, shard: int, attempt: str, limit: int):
        self.files, self.folder = storage(root)
        self.shard, self.attempt, self.limit, self.part = shard, attempt, limit, 0
        self.out = None

    def write(self, member: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.temporary = f"{self.folder}/_writing-{self.shard:06d}-{self.part:04d}-{self.attempt}"
            self.out, self.records, self.size, self.digest = self.files.open_output_stream(self.temporary), 0, 0, hashlib.sha256()
        self.out.write(member)
        self.digest.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        if self.size >= self.limit:
            yield self.close()

    def close(self) -> tuple:
        self.out.close()
        self.out, name = None, f"{self.shard:06d}-{self.part:04d}.warc.gz"
        self.files.move(self.temporary, f"{self.folder}/{name}")
        self.part += 1
        return name, self.records, self.size, self.digest.hexdigest()


def with_shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``pages`` with their ``shard``, and the number of shards."""
    count, total = pages.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, math.ceil(total / shard_bytes))
    drawn = F.pmod(F.xxhash64("page_id"), F.lit(SLICES)) < math.ceil(SLICES * min(1.0, SAMPLED_PAGES / max(1, count)))
    sample = pages.where(F.col("page_id").isNotNull() & drawn).select("page_id", "size").collect() if shards > 1 else []
    limits, weight, whole = [], 0, sum(r["size"] for r in sample)
    for page_id, size in sorted(sample):
        weight += size
        if weight * shards >= whole * (len(limits) + 1) and (not limits or page_id > limits[-1]):
            limits.append(float(page_id))
    limits = sorted(set(limits[:-1]))
    if not limits:
        return pages.withColumn("shard", F.lit(0)), 1
    lowest = float("-inf")
    keyed = pages.withColumn("_key", F.coalesce(F.col("page_id").cast("double"), F.lit(lowest)))
    split = Bucketizer(splits=[lowest, *limits, float("inf")], inputCol="_key", outputCol="_shard").transform(keyed)
    return split.withColumn("shard", F.col("_shard").cast("int")).drop("_key", "_shard"), len(limits) + 1


def write_archives(
    pages: DataFrame, root: str, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = 1 << 25, file_bytes: int = 1 << 28
) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` of all pages under ``root``, a new folder, and returns the manifest.

    ``shard_bytes`` of payload make a shard, and ``file_bytes`` compressed
    close a file. ``date`` is the records' capture time.
    """
    spark = pages.sparkSession
    files, folder = storage(root)
    files.create_dir(folder, recursive=True)
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), "url", html.alias("html"), F.octet_length(html).cast("long").alias("size")
    )
    rows, shards = with_shards(rows, shard_bytes)
    rows = rows.withColumn("digest", F.sha2("html", 256))
    light = rows.where((F.col("size") >= LEAST_SHARED) & F.col("page_id").isNotNull()).select("shard", "page_id", "digest")
    firsts = light.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = light.join(firsts, "digest").where("page_id > first").distinct()
    # A note that a page is a revisit is sorted in just before the page itself.
    notes = revisits.select("shard", "page_id", "digest", F.lit(0).alias("kind"), "first", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    bodies = rows.select("shard", "page_id", "digest", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("first"), "url", "html")
    ordered = notes.union(bodies).repartitionById(shards, F.col("shard")).sortWithinPartitions("page_id", "digest", "kind", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out, noted = TaskContext.get(), None, (None, None, None)
        attempt = f"{task.stageId()}-{task.taskAttemptId()}"
        done: list[tuple] = []
        for b in batches:
            for shard, page_id, digest, kind, first, url, text in zip(*(c.to_pylist() for c in b.columns)):
                if kind == 0:
                    noted = page_id, digest, first
                    continue
                out = out or ShardFiles(root, shard, attempt, file_bytes)
                refers_to = noted[2] if noted[:2] == (page_id, digest) else None
                done += out.write(gzip.compress(record(page_id, url, text.encode(), digest, refers_to, date), 6, mtime=0))
        if out and out.out:
            done.append(out.close())
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes", "sha256"), d)) for d in done])

    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


def headers(stream: BinaryIO) -> dict[str, str]:
    """The header lines up to an empty one, by lower-case name; empty at the end of the file."""
    found: dict[str, str] = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of an uncompressed archive, in the columns of ``RECORD``; digests are verified."""

    def page(reference: str | None) -> int | None:
        number = (reference or "").strip("<>").rpartition(":")[2]
        return int(number) if number not in ("", "none") else None

    while head := headers(stream):
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = head["warc-payload-digest"].partition(":")[2], head["warc-type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"record {head['warc-record-id']} does not match its digest")
        size = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
        yield (page(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], page(head.get("warc-refers-to")),
               size, digest, None if revisit else payload)


def read_archives(spark: SparkSession, root: str, payloads: bool = True) -> DataFrame:
    """All records of the files in the manifest under ``root``; ``payload`` is null without ``payloads``."""
    manifest = spark.read.parquet(f"{root}/manifest")
    names = [c.split()[0] for c in RECORD.split(", ")]
    kinds = dict(page_id=pa.int64(), refers_to=pa.int64(), payload_bytes=pa.int64(), payload=pa.binary())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = storage(root)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(n, pa.string())) for n, v in zip(names, zip(*rows))], names=names)

        for b in batches:
            for name in b.column(0).to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for r in records(stream):
                        rows.append(r if payloads else (*r[:-1], None))
                        size += r[4]
                        if size > 1 << 23:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, RECORD)
