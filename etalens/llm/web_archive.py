"""Write web pages as WARC archives, and read archives back as one row per capture.

A capture has three records: the request, the response and metadata.  Request and metadata name
the response they belong to (WARC-Concurrent-To), and reading joins them through that.  A page
whose payload is that of an earlier page is written as a revisit without it.

Archives are written by Spark's text writer, since a record is text that ends in two line breaks,
and so reach any file system that Spark does.  They are gzip files of a bounded number of records.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"

RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, fields string, payload binary"
)


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a value in upper-case base 32."""
    digits = F.sha1(data)
    fives = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 40, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, name: Column, uri: Column, date: str, more: Column, media: str, block: Column) -> Column:
    return F.concat(
        F.lit("WARC/1.1" + BREAK + "WARC-Type: "), kind,
        F.lit(BREAK + "WARC-Record-ID: "), name,
        F.lit(f"{BREAK}WARC-Date: {date}{BREAK}WARC-Target-URI: "), uri,
        more,
        F.lit(f"{BREAK}Content-Type: {media}{BREAK}Content-Length: "), F.octet_length(block).cast("string"),
        F.lit(BREAK * 2), block,
    )


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, records_per_file: int = 3000
) -> None:
    """Write the captures of ``pages`` (page_id, url, html) to a new folder.

    A null html is an empty payload.  Of pages with equal payloads of at least ``least_bytes``
    bytes, the one with the smallest page_id holds it.  Rows that repeat a page_id are one capture.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), sha1_base32(html.cast("binary")).alias("digest"))
    holders = pages.groupBy("digest").agg(F.min("page_id").alias("holder"))
    pages = pages.join(holders, "digest")
    again = (F.col("page_id") > F.col("holder")) & (F.octet_length("html") >= least_bytes)

    def name(page: str, kind: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(page).cast("string"), F.lit(f":{kind}>"))

    uri = F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.lit("about:blank"))
    digest = F.concat(F.lit(BREAK + "WARC-Payload-Digest: sha1:"), F.col("digest"))
    refers = F.when(again, F.concat(
        F.lit(f"{BREAK}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{BREAK}WARC-Refers-To: "),
        name("holder", "response"),
    )).otherwise(F.lit(""))
    concurrent = F.concat(F.lit(BREAK + "WARC-Concurrent-To: "), name("page_id", "response"))
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(BREAK * 2), F.when(again, F.lit("")).otherwise(F.col("html")),
    )
    ask = F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1" + BREAK * 2))
    about = F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(BREAK))
    kind = F.when(again, F.lit("revisit")).otherwise(F.lit("response"))
    records = F.array(
        _record(F.lit("request"), name("page_id", "request"), uri, date, concurrent, "application/http; msgtype=request", ask),
        _record(kind, name("page_id", "response"), uri, date, F.concat(digest, refers), "application/http; msgtype=response", answer),
        _record(F.lit("metadata"), name("page_id", "metadata"), uri, date, concurrent, "application/warc-fields", about),
    )
    (
        pages.select(F.explode(records).alias("value"))
        .write.option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive, found by their stated lengths; gzip members may follow each other."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    data, at = b"".join(parts) or data, 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split(BREAK)[1:]
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start, at = end + 4, end + 4 + int(head.get("content-length", 0))
        block, at = data[start:at], at + 4
        payload, fields, size = None, None, None
        kind = head.get("warc-type")
        if kind in ("response", "revisit"):
            http, _, body = block.partition(b"\r\n\r\n")
            fields = http.decode("utf-8", "replace")
            payload = body if kind == "response" else None
            stated = [x for x in fields.lower().split(BREAK) if x.startswith("content-length:")]
            size = len(body) if kind == "response" else int(stated[0][15:]) if stated else None
        else:
            fields = block.decode("utf-8", "replace")
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if payload is not None:
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (
            head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-refers-to"),
            head.get("warc-target-uri"), digest, size, fields, payload,
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder; the digest of a payload is computed from it."""
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if rows := list(parse_archive(content.as_py())):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture: ``record_id`` of the response, ``request``, ``response``, ``metadata``.

    A record without its partners yields a capture in which those are null.
    """
    records = read_records(spark, path)
    wanted = {
        "request": ["record_id", "target_uri", "fields"],
        "response": ["type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "fields", "payload"],
        "metadata": ["record_id", "fields"],
    }
    is_a = {k: F.col("type") == k for k in ("request", "metadata")} | {"response": F.col("type").isin("response", "revisit")}
    parts = {f"{k}_{c}": F.max(F.when(is_a[k], F.col(c))).alias(f"{k}_{c}") for k, cols in wanted.items() for c in cols}
    joined = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(*parts.values())
    nested = [F.struct(*[F.col(f"{k}_{c}").alias(c) for c in cols]).alias(k) for k, cols in wanted.items()]
    return joined.select("capture_id", *nested)
