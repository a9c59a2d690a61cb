"""WARC archives of web pages, written and read in chunks.

Payloads travel as a table of chunks: page, chunk number, bytes, and the length and
digests of all bytes so far. Rows therefore have a bounded size however large a payload is; the
writer compresses one chunk after the other, and the reader hands chunks on as it
meets them and checks the last digest against the record's header.

Pages with equal payloads are stored once. Which page keeps the payload is decided from a narrow
table of digests before any payload moves. Each task writes archives of its own, and a list
of the files that finished tasks wrote is kept by Spark's committer: what a lost executor
left behind is not on it.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote, unquote_to_bytes

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.llm.tables import saved

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30  # compressed size from which on a task begins a new archive
URN = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A payload shared by one page in so many is joined by broadcast: there are no more than so many of them.
COMMON = 1000


def _batches(rows: Iterator[dict], schema: pa.Schema, limit: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``limit`` bytes of data, 4096 rows at most."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row.get("data") or b"")
        if size >= limit or len(part) == 4096:
            yield pa.RecordBatch.from_pylist(part, schema)
            part, size = [], 0
    yield pa.RecordBatch.from_pylist(part, schema)


def page_chunks(pages: DataFrame, data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(page_id, key, url, chunk, n_bytes, sha1, sha256, data)`` for each part of each page's ``html`` as UTF-8.

    ``n_bytes`` and the digests cover the payload up to the end of the chunk. A NULL or empty payload is one
    empty chunk. Without ``data`` there is one row for each page, on its whole payload. ``key`` tells
    pages apart that share a page_id.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    ddl = f"page_id {kind}, key long, url string, chunk int, n_bytes long, sha1 binary, sha256 binary" + ", data binary" * data
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                ids, keys, urls = (batch.column(i).to_pylist() for i in range(3))
                for i, payload in enumerate(batch.column(3).cast(pa.large_binary())):
                    view = memoryview(payload.as_buffer() or b"")
                    sha1, sha256 = hashlib.sha1(), hashlib.sha256()
                    for chunk, start in enumerate(range(0, max(len(view), 1), chunk_bytes)):
                        part = view[start : start + chunk_bytes]
                        sha1.update(part)
                        sha256.update(part)
                        end = start + len(part)
                        if data or end == len(view):
                            row = {"page_id": ids[i], "key": keys[i], "url": urls[i], "chunk": chunk, "n_bytes": end}
                            row |= {"sha1": sha1.digest(), "sha256": sha256.digest()}
                            yield row | {"data": bytes(part)} if data else row

        yield from _batches(rows(), schema, 4 * chunk_bytes)

    return pages.select("page_id", F.xxhash64("url", "html").alias("key"), "url", "html").mapInArrow(run, ddl)


def _planned(spark: SparkSession, pages: DataFrame, least: int) -> DataFrame:
    """``(page_id, key, size, digest, original)``: what each record will say; ``original`` is NULL for a page that keeps its payload."""
    whole = page_chunks(pages, data=False).where(F.col("page_id").isNotNull())
    whole = whole.groupBy("page_id").agg(F.min(F.struct("key", "n_bytes", "sha1", "sha256")).alias("_w"))
    whole = whole.select("page_id", "_w.key", F.col("_w.n_bytes").alias("size"), F.col("_w.sha1").alias("digest"), "_w.sha256")
    whole = saved(spark, whole, "payload-digests")
    copies = whole.where(F.col("size") >= least).groupBy("sha256").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    copies = saved(spark, copies.where("n > 1"), "payload-copies")
    common = F.col("n") * COMMON >= whole.count()
    often, seldom = (copies.where(c).select("sha256", "original") for c in (common, ~common))
    often = F.broadcast(often)
    found = whole.join(often, "sha256").unionByName(whole.join(often, "sha256", "left_anti").join(seldom, "sha256", "left"))
    original = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return found.select("page_id", "key", "size", "digest", original.alias("original"))


def _header(row: dict, date: str) -> bytes:
    """Everything before the payload: the record's header and that of the HTTP reply."""
    digest = b32encode(row["digest"]).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    urn = lambda key: f"<{URN}{quote(str(key), safe='')}>"
    copy = row["original"] is not None
    fields = {
        "WARC-Type": "revisit" if copy else "response",
        "WARC-Record-ID": urn(row["page_id"]),
        "WARC-Target-URI": quote(row["url"] or urn(row["page_id"])[1:-1], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if copy:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": urn(row["original"])}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + (0 if copy else row["size"])}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n", http]).encode()


def write_archives(
    spark: SparkSession, pages: DataFrame, folder: str, least: int = 0, chunk_bytes: int = CHUNK_BYTES, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write ``pages(page_id, url, html)`` as compressed WARC archives into the new ``folder``, which all machines share.

    Of pages with equal payloads of ``least`` bytes or more, that with the largest page_id keeps the payload as a
    ``response``; the others are ``revisit`` records that refer to it. A page_id names one record: if it
    repeats, one of its rows is written. Rows without page_id cannot be named and are left out. Other columns are
    ignored. No pages make an archive folder without records.
    """
    plan = _planned(spark, pages, least)
    chunks = page_chunks(pages, chunk_bytes=chunk_bytes).select("page_id", "key", "url", "chunk", "n_bytes", "data")
    rows = chunks.join(plan, ["page_id", "key"]).where(F.col("original").isNull() | (F.col("chunk") == 0))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = pa.schema([("file", pa.string()), ("records", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(f"{path}/archives", recursive=True)
        task = TaskContext.get()
        out, files, counts, packer, last = None, [], [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["page_id"], row["chunk"]) == last:  # a repeated row
                    continue
                last = row["page_id"], row["chunk"]
                if not row["chunk"]:
                    if out is None or out.tell() >= archive_bytes:
                        if out:
                            out.close()
                        files.append(f"archives/{task.partitionId():06d}-{task.taskAttemptId()}-{len(files)}.warc.gz")
                        counts.append(0)
                        out = system.open_output_stream(f"{path}/{files[-1]}", compression=None)
                    packer = zlib.compressobj(wbits=31)  # each record is a gzip member of its own
                    out.write(packer.compress(_header(row, date)))
                    counts[-1] += 1
                copy = row["original"] is not None
                if not copy:
                    out.write(packer.compress(row["data"]))
                if copy or row["n_bytes"] == row["size"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(counts, pa.int64())], schema=schema)

    order = rows.select("page_id", "chunk", "url", "n_bytes", "size", "digest", "original", "data").sortWithinPartitions("page_id", "chunk")
    order.mapInArrow(run, "file string, records long").write.parquet(f"{folder}/files")


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records(stream: gzip.GzipFile, data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Chunks of the response and revisit records of one archive; without ``data``, one row for each record."""
    named = lambda urn: unquote_to_bytes(urn.strip("<>").removeprefix(URN)).decode() if urn else None
    while version := stream.readline():
        if not version.strip():
            continue
        head = _fields(stream)
        kind, left = head.get("warc-type"), int(head["content-length"])
        if kind not in ("response", "revisit"):
            while left and (part := stream.read(min(left, chunk_bytes))):
                left -= len(part)
            continue
        http = {}
        if head.get("content-type", "").startswith("application/http"):
            start = stream.tell()
            http = _fields(stream)
            left -= stream.tell() - start
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
        row = {"page_id": named(head["warc-record-id"]), "url": head.get("warc-target-uri"), "record_type": kind}
        row |= {"refers_to": named(head.get("warc-refers-to")), "payload_digest": stated}
        if kind == "revisit":
            stream.read(left)
            yield row | {"chunk": 0, "payload_bytes": int(http.get("content-length", 0)), "data": None}
            continue
        sha1, size, chunk = hashlib.sha1(), 0, 0
        while True:
            part = stream.read(min(left, chunk_bytes))
            if left and not part:
                raise ValueError(f"archive ends within record {row['page_id']}")
            sha1.update(part)
            left, size = left - len(part), size + len(part)
            digest = b32encode(sha1.digest()).decode()
            if not left and stated and digest != stated:
                raise ValueError(f"payload of record {row['page_id']} does not have the digest in its header")
            if data or not left:
                yield row | {"payload_digest": digest, "chunk": chunk, "payload_bytes": size, "data": part}
            chunk += 1
            if not left:
                break


def read_archives(spark: SparkSession, folder: str, data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(page_id, url, record_type, refers_to, payload_digest, chunk, payload_bytes, data)`` from the archives in ``folder``.

    A payload comes as numbered chunks, with the length and SHA-1 (base32) of all bytes so far; a revisit as one row
    without data, with those of the whole payload. Without ``data`` each record is one row, on its whole
    payload. Ids are text. A payload that does not have the digest in its header fails the job.
    """
    files = spark.read.parquet(f"{folder}/files").select("file")
    ddl = "page_id string, url string, record_type string, refers_to string, payload_digest string, chunk int, payload_bytes long"
    ddl += ", data binary" * data
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with system.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    yield from _batches(records(stream, data, chunk_bytes), schema, 4 * chunk_bytes)

    return files.repartition(max(1, files.count())).mapInArrow(run, ddl)
