"""Web archives: write pages as WARC records, read them back as a table of payload chunks.

Every record is a gzip member of its own, as archive tools expect. Pages with
equal payloads are stored once; the others are revisit records that name the
stored one. Writer and reader stream: payloads pass as rows of bounded size.
The reader's rows are (record, chunk number), and each carries the length and
SHA-1 digest of the payload up to its end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivist.llm.rows import ROW, marked, marks, numbered, stored
from archivist.sources.files import new_file, store

CHUNK_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = pa.schema([
    ("path", pa.string()), ("record", pa.int64()), ("chunk", pa.int64()), ("record_type", pa.string()),
    ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())])
_CHUNK_DDL = ("path string, record long, chunk long, record_type string, page_id long, url string, refers_to long, "
              "payload binary, bytes_so_far long, digest_so_far string, last boolean")


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _heads(page: dict, date: str) -> bytes:
    """All of a record before its payload; a page without an id gets a record id without a number."""
    revisit = page["refers_to"] is not None
    size = 0 if revisit else page["size"]
    http = b"" if revisit else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page['page_id'])}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(page['sha1']))}"]
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"]))
    if revisit:
        head += [f"WARC-Refers-To: {name(page['refers_to'])}", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + size}"]
    return b"".join(["\r\n".join(head).encode(), b"\r\n\r\n", http])


def _revisits(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """The numbered rows whose payload a row with a larger page_id has too, with that largest id as `refers_to`."""
    narrow = rows.where(F.col("size") >= min_revisit_bytes).select(ROW, "page_id", "url", "sha1", "size")
    stays = narrow.groupBy("sha1", "size").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(narrow.join(stays.drop("n"), ["sha1", "size"]).where("refers_to != page_id"), "revisits")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) below `folder`; returns path and number of records.

    Of pages whose payloads are equal and at least `min_revisit_bytes` long,
    the one with the largest page_id is the response and the others revisit
    it. Null html is an empty payload. Pages without an id, and rows that
    repeat the response's id, are responses. One archive file per task.

    Sizes and digests alone decide which pages are revisits. The writers get
    payloads as rows of at most `chunk_bytes` and compress them as they come.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce("html", F.lit("")).cast("binary")
    rows = numbered(pages.select("page_id", "url", body.alias("body"), F.sha1(body).alias("sha1"),
                                 F.octet_length(body).cast("long").alias("size")))
    visits = _revisits(rows, min_revisit_bytes)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(chunk_bytes).cast("long"))
    responses = marked(rows, marks(visits), keep=False).select(
        "page_id", "url", "sha1", "size", F.lit(None).cast("long").alias("refers_to"), "body", F.explode(starts).alias("start"))
    responses = responses.withColumn("body", F.substring("body", F.col("start").cast("int") + 1, F.lit(chunk_bytes)))
    records = responses.unionByName(visits.select(
        "page_id", "url", "sha1", "size", F.col("refers_to").cast("long"), F.lit(b"").alias("body"), F.lit(0).cast("long").alias("start")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, n = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(folder, name) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    page = batch.slice(i, 1).to_pylist()[0]
                    if page["start"] == 0:
                        member = zlib.compressobj(6, wbits=31)
                        out.write(member.compress(_heads(page, date)))
                        n += 1
                    out.write(member.compress(page["body"]))
                    if page["refers_to"] is not None or page["start"] + len(page["body"]) == page["size"]:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})

    return stored(records.mapInArrow(write, "path string, records long"), "archives")


def _chunks(path: str, chunk_bytes: int, payload: bool) -> Iterator[dict]:
    """The chunk rows of one archive file, read as a stream."""
    files, at = store(path)
    number = lambda uri: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")) else None
    with files.open_input_stream(at, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
        record = -1
        while line := source.readline():
            if not line.strip():
                continue
            record += 1
            head = {}
            while (line := source.readline().decode().rstrip("\r\n")):
                key, _, value = line.partition(":")
                head[key.lower()] = value.strip()
            left = int(head["content-length"])
            if left and head.get("content-type", "").startswith("application/http"):
                while left and (line := source.readline()):
                    left -= len(line)
                    if line == b"\r\n":
                        break
            sha1, size, chunk = hashlib.sha1(), 0, 0
            declared = head.get("warc-payload-digest", "").removeprefix("sha1:")
            while True:
                data = source.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"{path}: record {record} is cut off")
                left, size = left - len(data), size + len(data)
                sha1.update(data)
                revisit = head["warc-type"] == "revisit"
                digest = declared if revisit else _base32(sha1.digest())
                if not left and declared and digest != declared:
                    raise ValueError(f"{path}: record {record} doesn't match its digest")
                yield {"path": path, "record": record, "chunk": chunk, "record_type": head["warc-type"],
                       "page_id": number(head.get("warc-record-id")), "url": head.get("warc-target-uri"),
                       "refers_to": number(head.get("warc-refers-to")), "payload": data if payload else None,
                       "bytes_so_far": size, "digest_so_far": digest, "last": not left}
                chunk += 1
                if not left:
                    break


def read_chunks(spark: SparkSession, archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, payload: bool = True) -> DataFrame:
    """The chunk table of the archive files in the column `path` of `archives`.

    Columns: path, record (0, 1, ... in its file), chunk, record_type, page_id,
    url, refers_to, payload, bytes_so_far, digest_so_far, last. An empty
    payload is one empty chunk; a revisit has one empty chunk and the digest
    it declares. With `payload=False` the bytes stay out. A record that is cut
    off or whose payload doesn't match its digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in _chunks(path, chunk_bytes, payload):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 200
                    if held >= 8 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)

    files = archives.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(read, _CHUNK_DDL)


def page_records(chunks: DataFrame) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type, refers_to; a revisit takes the size of its response."""
    records = chunks.where("last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to")
    responses = records.where("record_type = 'response'")
    sizes = responses.groupBy(F.col("payload_digest")).agg(F.max("payload_bytes").alias("full_bytes"))
    revisits = records.where("record_type = 'revisit'").join(sizes, "payload_digest")
    return responses.unionByName(revisits.withColumn("payload_bytes", F.col("full_bytes")).drop("full_bytes"))
