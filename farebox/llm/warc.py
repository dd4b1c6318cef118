"""Web pages to WARC archives and back, in chunks.

Payloads go through both ways as rows of a record and a chunk number, so no
task builds or parses a whole record in memory.  In the archive a payload
stands in HTTP's chunked transfer coding, whose chunks end in a line break:
Spark's text writer and reader, set to that line break, write and read the
files, on any storage Spark reaches and with its recovery from lost tasks.
Files are compressed, which also keeps each in one piece for its reader.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
CHUNK_BYTES = 1 << 18
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
CHUNKED = f"Transfer-Encoding: chunked{CRLF}{CRLF}"
CLOSING = f"0{CRLF}{CRLF}"
RECORD_URI = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32: five hexadecimal digits make four of base 32."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = lambda code: F.concat(*[F.lpad(F.conv(F.substring(code, 1 + at, 5), 16, 32), 4, "0") for at in range(0, 40, 5)])
    return F.translate(parts(F.sha1(data)), digits, letters)


def warc_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages as records: page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with
    the largest page_id is the response and the others revisit it.  Null html
    is an empty payload.  Rows that repeat a page_id are each a record.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": base32_sha1(F.col("payload"))}
    )
    # Grouped by digest and length, joined by digest: the join then has exchanges of its own, which Spark can
    # split where one payload is very common.
    firsts = (
        pages.where(F.col("payload_bytes") >= least_bytes)
        .groupBy(F.col("payload_digest").alias("_digest"), F.col("payload_bytes").alias("_bytes"))
        .agg(F.max("page_id").alias("_response"))
    )
    same = (F.col("payload_digest") == F.col("_digest")) & (F.col("payload_bytes") == F.col("_bytes"))
    revisit = F.col("page_id") != F.col("_response")
    return pages.join(firsts, same, "left").select(
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("_response")).alias("refers_to"),
    )


def _head(chunks: Column, chunk_bytes: int, date: str) -> Column:
    """Header lines of a record and of its HTTP message; the writer adds the last line break."""
    revisit = F.col("record_type") == "revisit"
    size = F.col("payload_bytes")
    last = size - (chunks - 1) * chunk_bytes
    coded = (  # the payload, a hexadecimal length for each chunk, and two line breaks for each
        size + F.when(chunks > 0, (chunks - 1) * (len(f"{chunk_bytes:X}") + 4) + F.length(F.hex(last)) + 4).otherwise(0)
    )
    http_length = F.concat(F.lit("Content-Length: "), size.cast("string"), F.lit(CRLF + CRLF))
    length = F.when(revisit, len(HTTP_HEAD) + F.length(http_length)).otherwise(len(HTTP_HEAD + CHUNKED + CLOSING) + coded)
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))
    uri = lambda key: F.concat(F.lit(f"<{RECORD_URI}"), key.cast("string"), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.coalesce(uri(F.col("page_id")), F.lit(f"<{RECORD_URI}>"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("WARC-Refers-To", uri(F.col("refers_to"))),
        field("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}"),
        field("Content-Length", length.cast("string")),
        F.lit(CRLF + HTTP_HEAD),
        F.when(revisit, F.substring(http_length, F.lit(1), F.length(http_length) - 2)).otherwise(CHUNKED[:-2]),
    )


def write_warc(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write records (see warc_records) as compressed WARC files, one per task, into the new folder `path`."""
    revisit = F.col("record_type") == "revisit"
    chunks = F.ceil(F.col("payload_bytes") / chunk_bytes)
    data = F.substring(F.col("payload"), (F.col("chunk_no") - 1) * chunk_bytes + 1, F.lit(chunk_bytes))
    line = (
        F.when(F.col("chunk_no") == 0, _head(F.col("_chunks"), chunk_bytes, date).cast("binary"))
        .when(F.col("chunk_no") <= F.col("_chunks"), F.concat(F.hex(F.octet_length(data)).cast("binary"), F.lit(CRLF.encode()), data))
        .otherwise(F.when(revisit, F.lit(CRLF.encode())).otherwise(F.lit((CLOSING + CRLF).encode())))
    )
    (
        records.withColumn("_chunks", F.when(revisit, 0).otherwise(chunks).cast("int"))
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("_chunks") + 1)))
        .select(line.cast("string").alias("value"))  # bytes stay as they are
        .write.option("lineSep", CRLF)
        .option("compression", "gzip")
        .text(path)
    )


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case."""
    found = {}
    while line := next(lines):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _chunk(lines: Iterator[bytes], size: int) -> bytes:
    """A chunk of `size` bytes, which may itself hold line breaks."""
    parts = [next(lines)]
    got = len(parts[0])
    while got < size:
        parts.append(next(lines))
        got += 2 + len(parts[-1])
    return CRLF.encode().join(parts)


def _page_of(uri: str) -> int | None:
    key = uri.strip("<>").removeprefix(RECORD_URI)
    return int(key) if key else None


def chunk_rows(lines: Iterator[bytes], with_data: bool) -> Iterator[dict]:
    """Parse archive lines into chunk rows, each with the bytes and digest of the payload up to its end."""
    for line in lines:
        if line != b"WARC/1.1":
            continue  # blank lines behind a record
        head = _fields(lines)
        next(lines)  # HTTP status
        http = _fields(lines)
        row = {
            "page_id": _page_of(head["warc-record-id"]),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "refers_to": _page_of(head.get("warc-refers-to", "")),
            "stated_digest": head["warc-payload-digest"].removeprefix("sha1:"),
        }
        if row["record_type"] == "revisit":
            size = int(http["content-length"])
            yield row | {"chunk_no": 0, "last": True, "bytes_so_far": size, "digest_so_far": row["stated_digest"], "data": None}
            continue
        digest, so_far, number = hashlib.sha1(), 0, 0
        size = int(next(lines), 16)
        while True:
            data = _chunk(lines, size) if size else b""
            digest.update(data)
            so_far += len(data)
            size = int(next(lines), 16) if size else 0
            yield row | {
                "chunk_no": number,
                "last": not size,
                "bytes_so_far": so_far,
                "digest_so_far": base64.b32encode(digest.digest()).decode(),
                "data": data if with_data else None,
            }
            number += 1
            if not size:
                break


CHUNK_TABLE = (
    "page_id long, url string, record_type string, refers_to long, stated_digest string, "
    "chunk_no int, last boolean, bytes_so_far long, digest_so_far string, data binary"
)
ROWS_AT_ONCE = 64


def read_warc(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """Archives as a table of chunks.  The row with `last` has the digest and length of the whole payload.

    A revisit is one row without data that states its payload's length and digest.
    """
    columns = [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("stated_digest", pa.string()), ("chunk_no", pa.int32()), ("last", pa.bool_()), ("bytes_so_far", pa.int64()),
        ("digest_so_far", pa.string()), ("data", pa.binary()),
    ]
    schema = pa.schema(columns)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        rows = []
        for row in chunk_rows(lines, with_data):
            rows.append(row)
            if len(rows) >= (ROWS_AT_ONCE if with_data else 10_000):
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    lines = spark.read.option("lineSep", CRLF).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, CHUNK_TABLE)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> DataFrame:
    """Write pages to archives at `path` and report, from what is read back, one row per page."""
    write_warc(warc_records(pages, least_bytes), path)
    return (
        read_warc(pages.sparkSession, path, with_data=False)
        .where("last")
        .select(
            "page_id",
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
            "record_type",
            "refers_to",
            (F.col("digest_so_far") == F.col("stated_digest")).alias("intact"),
        )
    )
