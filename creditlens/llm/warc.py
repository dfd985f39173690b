"""Writes web captures as WARC files, reads WARC files, and assembles captures from their records.

A capture is spread over several records: the request, the response (or a revisit of an
earlier, equal payload) and metadata. WARC-Concurrent-To names the record a record belongs
to; assembling joins them into one nested row for each capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.components import stored
from creditlens.llm.workers import ship_package

CAPTURE_DATE = "2020-01-01T00:00:00Z"
RECORD = "record_id string, type string, target_uri string, concurrent_to string, refers_to string, payload_digest string, payload_bytes long, fields array<struct<name:string,value:string>>, payload binary"
_TEXTS = 200


def _record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One compressed WARC record; headers without a value are left out."""
    lines = [f"WARC-Type: {kind}", f"WARC-Date: {CAPTURE_DATE}"]
    lines += [f"{name}: {re.sub(r'[\x00-\x1f\x7f]', '', value)}" for name, value in headers.items() if value is not None]
    head = "WARC/1.1\r\n" + "\r\n".join(lines) + f"\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def _capture(page: int | None, url: str | None, html: str | None, digest: str, size: int, original: str | None) -> bytes:
    """Request, response or revisit, and metadata of one page."""
    main = f"<urn:capture:{page}:{digest}>"
    host, _, path = re.sub(r"^[a-z]+://", "", url or "").partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode("utf-8", "replace")
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    http = "application/http;msgtype="
    headers = {"WARC-Record-ID": main, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": f"{http}response"}
    if original is None:
        answer = _record("response", headers, reply + (html or "").encode())
    else:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        answer = _record("revisit", headers | {"WARC-Refers-To": original, "WARC-Profile": profile}, reply)
    side = {"WARC-Target-URI": url, "WARC-Concurrent-To": main}
    facts = ("" if page is None else f"page-id: {page}\r\n").encode() + f"payload-length: {size}\r\n".encode()
    return b"".join((
        _record("request", {"WARC-Record-ID": f"<urn:capture:{page}:{digest}:request>", **side, "Content-Type": f"{http}request"}, request),
        answer,
        _record("metadata", {"WARC-Record-ID": f"<urn:capture:{page}:{digest}:metadata>", **side, "Content-Type": "application/warc-fields"}, facts),
    ))


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files below ``folder``; returns the stored list of files.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest
    page_id is stored as a response and the others as revisits of it. A null html is an
    empty payload. Repeated rows become records with equal ids, which assemble to one
    capture; so do equal payloads without a page_id, which are always responses. An empty
    table gives no files; only listed files are complete.
    """
    ship_package(spark)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"sha1": F.sha1("html"), "size": F.octet_length("html").cast("long")})
    groups = pages.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    placed = pages.join(groups.where("n > 1").select("sha1", "first"), "sha1", "left")
    revisits = F.coalesce((F.col("page_id") != F.col("first")) & (F.col("size") >= least_bytes), F.lit(False))
    placed = placed.select(
        "page_id", "url", F.when(~revisits, F.col("html")).alias("html"), "sha1", "size", F.when(revisits, F.col("first")).alias("first")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, out, records = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                for page, url, html, sha1, size, first in zip(*(x.to_pylist() for x in batch.slice(start, _TEXTS).columns)):
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    out.write(_capture(page, url, html, digest, size, first if first is None else f"<urn:capture:{first}:{digest}>"))
                    records += 3
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([records], pa.int64())})

    return stored(spark, placed.mapInArrow(run, "file string, records long"), folder, "files")


def _fields(lines: bytes) -> list[tuple[str, str]]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines() if ":" in line)
    return [(name.strip(), value.strip()) for name, _, value in pairs]


def parse_records(stream: io.BufferedIOBase, payloads: bool = True) -> Iterator[dict]:
    """Records of one uncompressed WARC stream, in order; the payload of an HTTP record is its body."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = b""
        while (line := stream.readline()).strip():
            head += line
        headers = {name.lower(): value for name, value in _fields(head)}
        block = stream.read(int(headers.get("content-length", 0)))
        kind, fields, payload = headers.get("warc-type"), [], block
        if headers.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(http)
        elif headers.get("content-type") == "application/warc-fields":
            fields = _fields(block)
        digest = (headers.get("warc-payload-digest") or "").removeprefix("sha1:") or None
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield {
            "record_id": headers.get("warc-record-id"), "type": kind, "target_uri": headers.get("warc-target-uri"),
            "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": len(payload),
            "fields": [{"name": name, "value": value} for name, value in fields], "payload": payload if payloads else None,
        }


def read_records(spark: SparkSession, files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the WARC files that ``files`` (file) lists, .gz or not.

    A response's digest is computed from its payload; other records give the digest they
    state. Without ``payloads`` the column payload stays null.
    """
    ship_package(spark)
    schema = spark.createDataFrame([], RECORD).schema
    names = pa.schema([
        *((x, pa.string()) for x in ("record_id", "type", "target_uri", "concurrent_to", "refers_to", "payload_digest")),
        ("payload_bytes", pa.int64()), ("fields", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))), ("payload", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{base}/{name}") as file:
                    stream = gzip.GzipFile(fileobj=file) if name.endswith(".gz") else file
                    rows = []
                    for record in parse_records(io.BufferedReader(stream), payloads):
                        rows.append(record)
                        if len(rows) == _TEXTS:
                            yield pa.RecordBatch.from_pylist(rows, names)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, names)

    tasks = max(1, files.count())
    return files.select("file").repartition(tasks, "file").mapInArrow(run, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: capture_id, main (response or revisit), request, metadata.

    Records join the record that WARC-Concurrent-To names. Repeated records count once: of
    several for one part the smallest is taken. Records whose main record is missing make a
    capture without one; records without any id share the null capture_id. No records give
    no rows.
    """
    is_main = F.col("type").isin("response", "revisit")
    parts = [c for c in records.columns if c != "concurrent_to"]
    part = F.struct(*parts)
    return records.groupBy(F.when(is_main, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")).alias("capture_id")).agg(
        F.min(F.when(is_main, part)).alias("main"),
        F.min(F.when(F.col("type") == "request", part)).alias("request"),
        F.min(F.when(F.col("type") == "metadata", part)).alias("metadata"),
    )
