"""Web archives (WARC 1.1): write captures as records, read archives back, assemble transactions.

A capture is stored as three records: the request, the response and a metadata record, the first
and last naming the response in WARC-Concurrent-To. A payload stored before is not stored again:
the later capture gets a revisit record that refers to the first response. Records are built and
read by Spark's text source, so archives can lie in any store Spark reaches, no archive is held in
memory whole, and a lost executor only repeats its own files.
"""

from __future__ import annotations

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurikat.session import scratch_path

VERSION_LINE = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
HTTP_REQUEST = "application/http;msgtype=request"
CAPTURE_FIELD = "capture-id: "
RECORD_COLUMNS = {
    "record_type": pa.string(),
    "record_id": pa.string(),
    "concurrent_to": pa.string(),
    "refers_to": pa.string(),
    "target_uri": pa.string(),
    "fields": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}
RECORD_SCHEMA = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "fields string, payload_bytes long, payload_digest string, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: every 5 hex digits are 4 base32 digits."""
    digest = F.sha1(data)
    groups = [F.lpad(F.upper(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32)), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(role: str, archive: str, row: str) -> Column:
    digest = F.md5(F.concat(F.lit(f"{role}:{archive}:"), F.col(row).cast("string")).cast("binary"))
    parts = [F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """A record's text up to the end of its block; headers with a null value are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.lit(VERSION_LINE), *lines, length, block)


def write_captures(
    captures: DataFrame, path: str, id_col: str, url_col: str, body_col: str, date: str = "1970-01-01T00:00:00Z", min_revisit: int = 0
) -> None:
    """Writes one transaction per row below ``path`` as gzip-compressed archives.

    Of rows with equal bodies of at least ``min_revisit`` bytes, the one with the smallest id gets
    the response record and the others revisit it. A null body is an empty one, a null URL is left
    out of the headers, and line breaks in URLs are escaped. Every row is a capture of its own, also
    when its id is null or repeated: records are named by row, and the metadata record holds the id.
    ``date`` is the WARC-Date of all records.
    """
    url = F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = captures.select(F.col(id_col).alias("id"), url.alias("url"), F.coalesce(F.col(body_col), F.lit("")).alias("body"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("body").cast("binary")), "size": F.octet_length("body"), "row": F.monotonically_increasing_id()})
    # Written, so that finding equal bodies and writing records see the same row numbers.
    numbered = scratch_path(captures.sparkSession, "numbered-captures")
    rows.write.option("compression", "zstd").parquet(numbered)
    rows = captures.sparkSession.read.parquet(numbered)
    long_enough = F.col("size") >= min_revisit
    smallest = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    stored = rows.filter(long_enough).groupBy("digest").agg(smallest["row"].alias("first"), F.count(F.lit(1)).alias("n"))
    # Only payloads that occur more than once matter: a small table next to the bodies.
    rows = rows.join(stored.filter("n > 1").drop("n"), "digest", "left")

    archive = uuid.uuid4().hex  # record ids are unique among all archives
    response_id = _record_id("response", archive, "row")
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("body").cast("string"),
        F.lit("\r\n\r\n"),
    )
    own = {"WARC-Record-ID": response_id, **common, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "Content-Type": F.lit(HTTP_RESPONSE)}
    response = _record({"WARC-Type": F.lit("response"), **own}, F.concat(http, F.col("body")))
    refers = {"WARC-Profile": F.lit(REVISIT_PROFILE), "WARC-Refers-To": _record_id("response", archive, "first")}
    revisit = _record({"WARC-Type": F.lit("revisit"), **own, **refers}, http)

    def beside(role: str, kind: str, block: Column) -> Column:
        ids = {"WARC-Record-ID": _record_id(role, archive, "row"), "WARC-Concurrent-To": response_id}
        return _record({"WARC-Type": F.lit(role), **ids, **common, "Content-Type": F.lit(kind)}, block)

    request = beside("request", HTTP_REQUEST, F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = beside("metadata", "application/warc-fields", F.concat(F.lit(CAPTURE_FIELD), F.coalesce(F.col("id").cast("string"), F.lit(""))))
    seen = long_enough & (F.col("first") != F.col("row"))
    # The text writer adds the line feed that ends the last record.
    text = F.concat(
        request, F.lit(RECORD_END), F.when(seen, revisit).otherwise(response), F.lit(RECORD_END), metadata, F.lit(RECORD_END[:-1])
    )
    rows.select(text.alias("value")).write.options(**{"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}).text(path, lineSep="\n")


def _parse(record: bytes, keep_payload: bool) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip().decode() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n"))}
    block = rest[: int(headers.get(b"content-length", 0))]
    kind = headers.get(b"warc-type")
    if headers.get(b"content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    fields = block.decode("utf-8", "replace") if headers.get(b"content-type") == "application/warc-fields" else None
    digest = headers.get(b"warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit":  # a revisit has no payload of its own: its header names the digest
        digest = b32encode(hashlib.sha1(block).digest()).decode()
    ids = (headers.get(b"warc-" + name) for name in (b"record-id", b"concurrent-to", b"refers-to", b"target-uri"))
    return (kind, *ids, fields, len(block), digest, block if keep_payload else None)


def _complete(fragments: Iterable[bytes]) -> Iterator[bytes]:
    """Joins the fragments of records whose own text holds the version line, by Content-Length."""
    held = b""
    for fragment in fragments:
        held = held + VERSION_LINE.encode() + fragment if held else fragment
        head, blank, block = held.partition(b"\r\n\r\n")
        length = next((int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")), 0)
        if blank and len(block) >= length:
            yield held
            held = b""


def read_records(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """One row per record of the gzip-compressed archives below ``path``.

    The payload (without HTTP headers) is measured and its digest computed from the bytes read;
    ``keep_payload=False`` leaves the bytes themselves null. No files give an empty table.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        fragments = (v.as_py() for b in batches for v in b.column(0).cast(pa.large_binary()))
        for record in _complete(f for f in fragments if f):
            held.append(_parse(record, keep_payload))
            size += len(record) if keep_payload else 500
            if size > 8 << 20:
                yield _to_batch(held)
                held, size = [], 0
        if held:
            yield _to_batch(held)

    return spark.read.text(path, lineSep=VERSION_LINE).mapInArrow(parse, RECORD_SCHEMA)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), RECORD_COLUMNS.values())]
    return pa.RecordBatch.from_arrays(columns, list(RECORD_COLUMNS))


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture (the response's record id), request, response, metadata.

    Records meet through the response that WARC-Concurrent-To names; a revisit stands in the place
    of its response. A missing part is null; a part that occurs twice is kept once.
    """
    part = F.struct(*[c for c in RECORD_COLUMNS if c != "concurrent_to"])
    of = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    parts = [F.first(F.when(F.col("record_type").isin(kinds), part), ignorenulls=True).alias(name) for name, kinds in of.items()]
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(*parts)


def resolve_revisits(transactions: DataFrame) -> DataFrame:
    """One row per capture with its own id (from its metadata), and size, digest and id of the
    capture that holds its payload: page_id, payload_bytes, payload_digest, record_type, refers_to,
    target_uri. A revisit whose response is missing keeps its digest and has no size."""
    page_id = F.when(F.col("metadata.fields").startswith(CAPTURE_FIELD), F.substring("metadata.fields", len(CAPTURE_FIELD) + 1, 40)).try_cast("long")
    own = transactions.select("capture", page_id.alias("page_id"), "response.*")
    stored = own.filter("record_type = 'response'").select(
        F.col("capture").alias("refers_to"), F.col("page_id").alias("_page"), F.col("payload_bytes").alias("_bytes")
    )
    revisit = F.col("record_type") == "revisit"
    # Responses refer to nothing: their own id as the key spreads them, where null would gather them.
    own = own.withColumn("refers_to", F.coalesce("refers_to", "capture"))
    return own.join(stored, "refers_to", "left").select(
        "page_id",
        F.when(revisit, F.col("_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(revisit, F.col("_page")).alias("refers_to"),
        "target_uri",
    )
