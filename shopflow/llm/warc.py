"""Write web pages as WARC archives and read archives back as one row for each capture.

Every page becomes a transaction of three records: the response, the request and metadata, the latter two naming
the response in ``WARC-Concurrent-To``. A payload that an earlier page already has becomes a revisit record without it.
Writing is a plain text sink; reading takes any archive, plain or gzipped, and joins the records of each transaction.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import stored

REVISIT_BYTES = 100  # smaller payloads are always written
FILE_BYTES = 32 << 20  # an archive's size before compression, about; a reader holds one archive at a time
_EOL = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _key(page_id: Column, url: Column) -> Column:
    """What tells a page's records from those of others."""
    return F.concat_ws(" ", F.coalesce(page_id.cast("string"), F.lit("-")), "digest", url)


def _id(kind: str, key: str = "_key") -> Column:
    """A record id in the form of a UUID, from the page and the kind of record; null without a key."""
    digits = F.md5(F.concat(F.lit(kind), F.col(key)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _fields(**values: Column | str) -> Column:
    """Named fields, a line each; fields that are null are left out."""
    lines = [F.concat(F.lit(k.replace("_", "-") + ": "), F.lit(v) if isinstance(v, str) else v, F.lit(_EOL)) for k, v in values.items()]
    return F.concat_ws("", *lines)


def _utc_now() -> Column:
    """The time in UTC, whatever zone the session formats times in."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())


def _record(kind: Column | str, block: Column, **fields: Column | str) -> Column:
    size = F.octet_length(block).cast("string")
    head = _fields(WARC_Type=kind, WARC_Date=F.date_format(_utc_now(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), **fields, Content_Length=size)
    return F.concat(F.lit("WARC/1.1" + _EOL), head, F.lit(_EOL), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped archives to the new folder ``path``.

    Of pages with equal payloads of at least REVISIT_BYTES bytes, the one with the smallest page_id is a response and the
    others revisit it. A null html is an empty payload. Pages without an id are always responses, and so is every row that repeats
    the smallest id. Line ends in urls are percent-encoded. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2(F.col("payload").cast("binary"), 256), "size": F.octet_length("payload").cast("long")}
    )
    repeated = stored(
        rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("least"), F.count("*").alias("n"))
        .where("n > 1").select("digest", F.col("least.page_id").alias("first"), F.col("least.url").alias("first_url")),
        "repeated-payloads",
    )
    total = rows.agg(F.sum(F.col("size") + 1500)).first()[0] or 0
    line = lambda url: F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    uri = line("url")
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}Content-Length: "), F.col("size").cast("string"),
        F.lit(_EOL * 2), F.when(revisit, "").otherwise(F.col("payload")),
    )
    request = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_EOL}{_EOL}"))
    about = _fields(page_id=F.col("page_id").cast("string"), refers_to_page_id=F.when(revisit, F.col("first").cast("string")))
    records = F.array(
        _record(
            F.when(revisit, "revisit").otherwise("response"), http, WARC_Record_ID=_id("response"), WARC_Target_URI=uri,
            WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.col("digest")), WARC_Profile=F.when(revisit, _SAME_PAYLOAD),
            WARC_Refers_To=_id("response", "_first"), WARC_Refers_To_Target_URI=F.when(revisit, line("first_url")),
            Content_Type="application/http;msgtype=response",
        ),
        _record(
            "request", request, WARC_Record_ID=_id("request"), WARC_Concurrent_To=_id("response"), WARC_Target_URI=uri,
            Content_Type="application/http;msgtype=request",
        ),
        _record(
            "metadata", about, WARC_Record_ID=_id("metadata"), WARC_Concurrent_To=_id("response"), WARC_Target_URI=uri,
            Content_Type="application/warc-fields",
        ),
    )
    (
        rows.join(repeated, "digest", "left")
        .withColumns({"_key": _key(F.col("page_id"), F.col("url")), "_first": F.when(revisit, _key(F.col("first"), F.col("first_url")))})
        .repartition(int(total // FILE_BYTES) + 1, "_key")
        .select(F.explode(records).alias("value"))
        .write.option("lineSep", _EOL * 2).option("compression", "gzip").text(path)
    )


_RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("target_uri", pa.string()),
    ("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def _headers(block: bytes) -> tuple[dict[str, str], int]:
    """Named fields up to an empty line, and where what follows begins."""
    end = block.find(b"\r\n\r\n")
    head = block if end < 0 else block[:end]
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split(_EOL) if ":" in line)
    return {k.strip().lower(): v.strip() for k, _, v in pairs}, len(block) if end < 0 else end + 4


def parse_archive(content: bytes, payloads: bool = True) -> Iterator[dict]:
    """The records of an archive. Payload size and digest are measured, or for a revisit taken from its fields."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = content.find(b"WARC/")
    while 0 <= at < len(content):
        end = content.find(b"\r\n\r\n", at)
        if end < 0:
            return
        fields, _ = _headers(content[at : end + 4])
        size = int(fields.get("content-length", 0))
        block = content[end + 4 : end + 4 + size]
        kind, payload = fields.get("warc-type"), block
        digest, length = None, len(block)
        if kind == "metadata":
            fields |= _headers(block)[0]
        elif "application/http" in fields.get("content-type", ""):
            http, start = _headers(block)
            payload = block[start:]
            digest, length = hashlib.sha256(payload).hexdigest(), len(payload)
            if kind == "revisit":
                digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
                length = int(http.get("content-length", 0))
        yield {
            "record_id": fields.get("warc-record-id"), "type": kind, "concurrent_to": fields.get("warc-concurrent-to"),
            "target_uri": fields.get("warc-target-uri"), "fields": list(fields.items()), "payload_bytes": length,
            "payload_digest": digest, "payload": payload if payloads and kind != "metadata" else None,
        }
        at = content.find(b"WARC/", end + 4 + size)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each record of the archives in ``path``; ``payloads=False`` leaves the payloads out."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py(), payloads):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 1000
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    ddl = (
        "record_id string, type string, concurrent_to string, target_uri string, fields map<string,string>, "
        "payload_bytes long, payload_digest string, payload binary"
    )
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, ddl)


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each response or revisit, with the request and the metadata that name it: ``response, request, metadata`` structs.

    What a capture lacks is null. Where several requests (or metadata records) name one response, one of them is taken.
    """
    records = stored(read_records(spark, path, payloads), "records")
    row = F.struct(*records.columns)

    def naming(kind: str) -> DataFrame:
        of = records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        return of.groupBy(F.col("concurrent_to").alias("id")).agg(F.any_value(row).alias(kind))

    captures = records.where(F.col("type").isin("response", "revisit")).select(F.col("record_id").alias("id"), row.alias("response"))
    return captures.join(naming("request"), "id", "left").join(naming("metadata"), "id", "left").drop("id")
