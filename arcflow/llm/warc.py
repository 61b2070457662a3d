"""Web archives: a deterministic sharded WARC writer and its reader.

Records are range-sorted by page id.  The limits of the ranges depend on the ids and
sizes alone, so equal input gives equal shards.  A task
writes each file under a temporary name, moves it to its final name when it is
complete, and reports it; the manifest of all reports is committed by Spark, and
readers open only the files it names.  A task that runs again writes the same
bytes under the same name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages per shard that set its limits.
SAMPLES = 50
MANIFEST = "shard int, name string, bytes bigint, records bigint"


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Spark folder name such as ``file:/data`` or ``s3://bucket/x``."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _header_value(text: str | None) -> str:
    """``text`` without characters that would end or break a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", text or "")


def _record(record_id: str, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Target-URI: {_header_value(url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_base32(digest)}",
        f"WARC-Block-Digest: sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}:{_base32(digest)}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Shard:
    """The files of one shard; a new one begins when the open one is large enough."""

    def __init__(self, folder: str, number: int, roll_bytes: int, done: list[tuple]):
        self.fs, self.folder = _filesystem(folder)
        self.number, self.roll_bytes, self.files = number, roll_bytes, 0
        self.out, self.done = None, done

    def write(self, data: bytes) -> None:
        if self.out is None:
            self.part = f"{self.folder}/tmp-{uuid.uuid4().hex}"
            self.out, self.size, self.records = self.fs.open_output_stream(self.part, compression=None), 0, 0
        self.out.write(data)
        self.size += len(data)
        self.records += 1
        if self.size >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.number:06d}-{self.files:04d}.warc.gz"
            self.fs.move(self.part, f"{self.folder}/{name}")
            self.done.append((self.number, name, self.size, self.records))
            self.files, self.out = self.files + 1, None


def _shard_limits(known: DataFrame, shards: int) -> np.ndarray:
    """Page ids that begin the second and all later shards, of about equal size.

    They come from about ``SAMPLES`` pages a shard, chosen by a hash of the id.
    """
    pages = known.where("page_id IS NOT NULL")
    share = min(1.0, SAMPLES * shards / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = sorted((r["page_id"], r["n"]) for r in chosen.select("page_id", "n").collect())
    ids, sizes = np.array(rows, np.int64).reshape(-1, 2).T
    # Headers count too, so pages without payload are spread as well.
    upto = np.cumsum(sizes + 500)
    steps = np.arange(1, shards) * (upto[-1] / shards) if len(upto) else []
    return np.unique(ids[np.searchsorted(upto, steps)])


def write_warc(
    pages: DataFrame,
    folder: str,
    roll_bytes: int = 256 << 20,
    date: str = "2024-01-01T00:00:00Z",
    level: int = 4,
    least_shards: int = 64,
) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as WARC files below ``folder``.

    ``folder`` is a new folder that all executors can write to.  Returns the
    committed manifest ``shard, name, bytes, records``.  Each record is one gzip
    member with the html in UTF-8 as its payload.  Of equal payloads the one with
    the smallest id is stored as a response and the others as revisits of it.

    A null html is an empty payload.  A page without an id is always a response,
    a repeated id with an equal payload a revisit of itself.  Further columns are
    not read; an empty table gives an empty manifest.  There are at least
    ``least_shards`` shards, and one for each ``roll_bytes`` of html.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    known = materialised(
        pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("n")), "payload-digests"
    )
    first = known.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("times")).where("times > 1")
    revisits = known.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    # The notes about revisits travel in front of their pages, so the payloads
    # are shuffled once only.
    rows = revisits.select(
        "page_id", F.lit(0).alias("kind"), F.col("digest").alias("url"), F.lit(None).cast("binary").alias("payload"), "first"
    ).union(pages.select("page_id", F.lit(1), "url", "payload", F.lit(None).cast("bigint")))
    total = known.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = int(max(total // roll_bytes + 1, least_shards))
    limits = spark.sparkContext.broadcast(_shard_limits(known, shards))
    target = folder.rstrip("/")

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits.value, ids.to_numpy(), side="right").astype(np.int32))

    anywhere = F.pmod(F.xxhash64("url", "payload"), F.lit(shards)).cast("int")
    shard_of = F.when(F.col("page_id").isNull(), anywhere).otherwise(range_of(F.coalesce("page_id", F.lit(0))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, done = None, []
        for batch in batches:
            for number, page_id, kind, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if shard is None or number != shard.number:
                    if shard is not None:
                        shard.close()
                    shard = _Shard(target, number, roll_bytes, done)
                    page, notes, times = None, {}, Counter()
                if page_id != page:
                    page, notes, times = page_id, {}, Counter()
                if kind == 0:
                    notes[bytes.fromhex(url)] = refers_to
                    continue
                digest = hashlib.sha1(payload).digest()
                # Pages without an id, and repeated ones, are told apart by their number.
                record_id = f"{'' if page_id is None else page_id}:{_base32(digest)}"
                if page_id is None:
                    record_id += f":{number}"
                if times[digest]:
                    record_id += f":{times[digest]}"
                times[digest] += 1
                data = _record(record_id, url, payload, digest, notes.get(digest), date)
                if page_id is not None:
                    notes.setdefault(digest, page_id)
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                shard.write(packer.compress(data) + packer.flush())
        if shard is not None:
            shard.close()
        columns = zip(*done, strict=True) if done else [[]] * 4
        kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=["shard", "name", "bytes", "records"]
        )

    _make_folder(spark, target)
    placed = rows.select(shard_of.alias("shard"), "*")
    ordered = placed.repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "kind", "url", "payload")
    manifest = f"{target}/manifest"
    ordered.mapInArrow(run, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def _make_folder(spark, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _headers(lines) -> dict[str, str]:
    """Header lines up to the empty one."""
    out = {}
    while (line := lines.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b": ")
        out[name.decode().lower()] = value.decode()
    return out


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">").split(":")[0]
    return int(number) if number else None


def _read_file(stream) -> Iterator[tuple]:
    while stream.readline():
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        payload_bytes = int(re.search(rb"(?m)^Content-Length: (\d+)", http).group(1))
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "response" and _base32(hashlib.sha1(payload).digest()) != digest:
            raise ValueError(f"payload digest differs in record {head['warc-record-id']}")
        yield (
            _page_of(head["warc-record-id"]),
            head["warc-target-uri"],
            payload_bytes,
            digest,
            head["warc-type"],
            _page_of(head.get("warc-refers-to")),
            payload if head["warc-type"] == "response" else None,
        )


def read_warc(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of the files that ``manifest`` names below ``folder``.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``; the payload is null for revisits and, with
    ``payloads=False``, for all.  Digests are checked and a difference fails the
    job.
    """
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    target = folder.rstrip("/")

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _filesystem(target)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for row in _read_file(stream):
                        rows.append(row if payloads else (*row[:6], None))
                        size += len(rows[-1][6] or b"")
                        if len(rows) == 5000 or size > 32 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    files = manifest.select("name").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "name")
    return files.mapInArrow(
        run,
        "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint, payload binary",
    )
