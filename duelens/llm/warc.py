"""WARC archives: write captures as request, response and metadata records, read them back as one row per capture.

Records are built as text columns and written by Spark's text writer, whose
line separator is the blank line that ends every WARC record, so archives land
on any file system Spark knows.  A payload that an earlier capture already has
becomes a `revisit` record that refers to that capture and leaves the bytes
out.  Reading parses whole archives (each up to 2 GB, the limit of a binary
row) and assembles transactions by the identifiers in WARC-Concurrent-To.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duelens.session import scratch_path

CRLF = "\r\n"
VERSION = "WARC/1.1"
MIN_REVISIT_BYTES = 100
PAGES_PER_ARCHIVE = 20_000
CRAWL_TIME = "2025-01-01T00:00:00Z"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string,"
    " page_id long, refers_to_page long, payload_bytes long, payload_digest string, block binary"
)


def record_id(kind: str, page: Column, url: Column, digest: Column) -> Column:
    """A stable identifier of a page's record of one kind; pages without an id, or that share one, differ by url or payload."""
    h = F.md5(F.concat_ws(" ", F.lit(kind), F.coalesce(page.cast("string"), F.lit("null")), url, digest))
    parts = [F.substring(h, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the blank line that ends it; null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(CRLF, F.lit(VERSION), *lines, size), F.lit(CRLF * 2), block)


def capture_roles(plain: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to, refers_url) of the pages whose payload another page with a smaller id has, from MIN_REVISIT_BYTES on.

    Only digests and urls are shuffled, and each digest is reduced to its smallest page before it moves.
    """
    digests = plain.where((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "url", "digest")
    first = digests.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"))
    later = digests.join(first, "digest").where(F.col("page_id") > F.col("first.page_id"))
    return later.select("page_id", "digest", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_url")).distinct()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write gzip-compressed archives of `pages` under `path`: a request, a response or revisit, and a metadata record each.

    A null url or html counts as empty.  Pages without an id are responses.
    Pages repeated with the same id, url and payload repeat their records, and
    come back as one capture.
    """
    spark = pages.sparkSession
    roles_path = scratch_path(spark, "warc-roles")
    html = F.coalesce(pages[html_col], F.lit(""))
    plain = pages.select(
        pages[id_col].alias("page_id"),
        F.regexp_replace(F.coalesce(pages[url_col], F.lit("")), r"\s", "%20").alias("url"),
        html.alias("html"),
        F.sha2(html.cast("binary"), 256).alias("digest"),
    )
    capture_roles(plain).write.parquet(roles_path)
    # a written table has a known size, so it is copied to executors only if small
    plain = plain.join(spark.read.parquet(roles_path), ["page_id", "digest"], "left")

    page, revisit = F.col("page_id"), F.col("refers_to").isNotNull()
    name = F.coalesce(page.cast("string"), F.lit("null"))
    own = (page, F.col("url"), F.col("digest"))
    capture = record_id("capture", *own)
    shared = [("WARC-Date", F.lit(CRAWL_TIME)), ("WARC-Target-URI", F.col("url")), ("X-Page-Id", name)]
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(CRLF * 2), F.when(revisit, F.lit("")).otherwise(F.col("html")),
    )
    response = _record(
        [
            ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
            ("WARC-Record-ID", capture), *shared,
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            ("WARC-Refers-To", F.when(revisit, record_id("capture", F.col("refers_to"), F.col("refers_url"), F.col("digest")))),
            ("X-Refers-To-Page", F.col("refers_to").cast("string")),
            ("WARC-Profile", F.when(revisit, F.lit(IDENTICAL_PAYLOAD))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        http,
    )
    request = _record(
        [("WARC-Type", F.lit("request")), ("WARC-Record-ID", record_id("request", *own)), *shared,
         ("WARC-Concurrent-To", capture), ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{CRLF * 2}")),
    )
    metadata = _record(
        [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", record_id("metadata", *own)), *shared,
         ("WARC-Concurrent-To", capture), ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("charset: utf-8"), F.lit(CRLF)),
    )
    (
        plain.select(F.explode(F.array(request, response, metadata)).alias("value"))
        .write.option("lineSep", CRLF * 2).option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * PAGES_PER_ARCHIVE).text(path)
    )


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (names in lower case) and block of each record of one archive, by the lengths it states."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    view, at = memoryview(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        yield headers, view[end + 4 : end + 4 + size]
        at = end + 4 + size


def _fields(headers: dict[str, str], block: memoryview, with_block: bool) -> tuple:
    kind, size, digest = headers.get("warc-type"), len(block), None
    if kind in ("response", "revisit"):
        raw = bytes(block)
        head, _, payload = raw.partition(b"\r\n\r\n")
        if kind == "response":
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        else:  # the bytes are left out; the record states what they are
            stated = [x for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            size = int(stated[0].split(b":")[1]) if stated else None
            digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
    pages = [headers.get(name, "") for name in ("x-page-id", "x-refers-to-page")]
    names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")
    return (
        *map(headers.get, names), *(int(p) if p.lstrip("-").isdigit() else None for p in pages),
        size, digest, bytes(block) if with_block else None,
    )


def read_records(spark: SparkSession, path: str, with_block: bool = True) -> DataFrame:
    """One row per record of the archives under `path` (see RECORD); `with_block=False` leaves the blocks out."""
    schema = pa.schema([
        *((n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "refers_to", "target_uri")),
        *((n, pa.int64()) for n in ("page_id", "refers_to_page", "payload_bytes")), ("payload_digest", pa.string()), ("block", pa.binary()),
    ])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                held = 0
                for headers, block in parse_archive(content.as_py()):
                    rows.append(_fields(headers, block, with_block))
                    held += len(block) if with_block else 200
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with the request and metadata records concurrent to it nested inside.

    A capture without one of them has null there; of several, the one with the
    smallest identifier is taken.  Requests and metadata of no capture are left out.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit")).dropDuplicates(["record_id"])

    def companions(kind: str) -> DataFrame:
        fields = F.struct("record_id", "target_uri", "block")
        return (
            records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
            .groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min(fields).alias(kind))
        )

    return captures.join(companions("request"), "record_id", "left").join(companions("metadata"), "record_id", "left")


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page and report each capture as read back: payload size, digest, kind and what it refers to."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    captures = assemble_captures(read_records(spark, path, with_block=False))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to_page").alias("refers_to"),
        "target_uri", F.col("request.record_id").alias("request_id"), F.col("metadata.record_id").alias("metadata_id"),
    )
