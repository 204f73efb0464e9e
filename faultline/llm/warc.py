"""Web archives (WARC 1.1): writing pages as records, and reading records back.

Pages are written through Spark's text writer, whose line separator is the
blank line that ends a record, into gzip files of a bounded number of records.
A long record is cut into segments: the first keeps the record's type, the
others are continuations that name the first one's id. Reading goes by each
record's declared length, puts segments together in order, checks their total
length and undoes chunked transfer framing.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT = 1 << 16
RECORDS_PER_FILE = 1024
FRAME = 1 << 13
END = b"\r\n"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    frames = (payload[at:at + FRAME] for at in range(0, len(payload), FRAME))
    return b"".join(b"%x\r\n%b\r\n" % (len(f), f) for f in frames) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    out, at = [], 0
    while True:
        line = body.index(END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        if len(out[-1]) < size or body[line + 2 + size:line + 4 + size] != END:
            raise ValueError("a chunk is shorter than it says")
        at = line + 4 + size


def _headers(first: bytes, fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {v}".replace("\r", " ").replace("\n", " ").encode() for k, v in fields.items() if v is not None]
    return END.join([first, *lines, b"", b""])


def page_records(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> Iterator[bytes]:
    """The records of one page, without the blank line after each; ``original`` is the page that it repeats, if any."""
    label = digest(payload)
    head: dict[str, object] = {"Content-Type": "text/html; charset=utf-8"}
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}:{label}>", "WARC-Date": date,
              "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{label}", "Content-Type": "application/http;msgtype=response"}
    if original is None:
        block = _headers(b"HTTP/1.1 200 OK", head | {"Transfer-Encoding": "chunked"}) + chunked(payload)
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{original}:{label}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        block = _headers(b"HTTP/1.1 200 OK", head | {"Content-Length": len(payload)})
    parts = [block[at:at + SEGMENT] for at in range(0, len(block), SEGMENT)]
    if len(parts) > 1:
        fields["WARC-Segment-Number"] = 1
    yield _headers(b"WARC/1.1", fields | {"Content-Length": len(parts[0])}) + parts[0]
    for number, part in enumerate(parts[1:], 2):
        yield _headers(b"WARC/1.1", {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{label}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"], "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None, "Content-Length": len(part)}) + part


def write_pages(pages: DataFrame, path: str, originals: DataFrame, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> None:
    """Writes one response or revisit record per page into gzip archives under ``path``, a new folder.

    ``originals`` (payload_key, original) names the page whose record others with the same payload refer to; see
    ``repeated_payloads``. Null html counts as empty.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("payload_key"))
    rows = rows.join(originals, "payload_key", "left").select(
        "id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))
                records = [r for key, url, text, original in rows for r in page_records(key, url, text.encode(), original, date)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = rows.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value"))
    (records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def repeated_payloads(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Payloads that several pages have: payload_key, and original, the largest of their ids."""
    key = F.sha1(F.coalesce(F.col(html_col), F.lit(""))).alias("payload_key")
    found = pages.groupBy(key).agg(F.max(id_col).alias("original"), F.count("*").alias("n"))
    return found.where("n > 1").select("payload_key", "original")


def split_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive, gzip members or plain."""
    if archive[:2] == b"\x1f\x8b":
        members, rest = [], archive
        while rest:
            reader = zlib.decompressobj(31)
            members.append(reader.decompress(rest) + reader.flush())
            rest = reader.unused_data
        archive = b"".join(members)
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        first, *lines = archive[at:end].decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, archive[end + 4:at]
        if archive[at:at + 4] != b"\r\n\r\n":
            raise ValueError("a record is longer or shorter than it says")
        at += 4


def http_payload(block: bytes) -> tuple[bytes, int]:
    """Payload of an HTTP response, and the length that its headers declare (or that of the payload)."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(END)[1:])}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = unchunked(body)
    return body, int(fields.get(b"content-length", len(body)))


_RECORD = "record_id string, record_type string, refers_to string, url string, label string"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit record under ``path``, put together from its segments.

    Returns record_id, record_type, refers_to (a record id), url, payload_digest, payload_bytes and payload (empty for
    revisits, whose digest and length are those that the record declares). Incomplete or damaged records raise an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri", "warc-payload-digest")
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                held = []
                for headers, block in split_records(archive):
                    if headers["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    number = headers.get("warc-segment-number")
                    held.append((*(headers.get(n) for n in names), headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                                 int(number) if number else None, int(headers.get("warc-segment-total-length", 0)), block))
                    if len(held) == 256:
                        yield _batch(held, _SEGMENT)
                        held = []
                yield _batch(held, _SEGMENT)

    found = files.mapInArrow(segments, f"{_RECORD}, origin string, number int, total long, block binary")
    # Records of equal id are equal, so their segments may be exchanged for each other.
    parts = found.where("number is not null").groupBy("origin", "number").agg(
        F.count("*").alias("copies"), F.max("total").alias("total"),
        F.first(F.struct("record_id", "record_type", "refers_to", "url", "label", "block")).alias("part"))
    joined = parts.groupBy("origin").agg(F.sort_array(F.collect_list(F.struct("number", "part"))).alias("parts"),
                                         F.max("total").alias("total"), F.max("copies").alias("copies"))
    head = F.col("parts")[0]["part"]
    blocks = F.transform("parts", lambda p: p["part"]["block"])
    joined = joined.select(*[head[c].alias(c) for c in ("record_id", "record_type", "refers_to", "url", "label")], "total",
                           blocks.alias("blocks"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")
    whole = found.where("number is null").select("record_id", "record_type", "refers_to", "url", "label",
                                                 F.lit(None).cast("long").alias("total"), F.array("block").alias("blocks"))

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record, kind, refers, url, label, total, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                block = b"".join(blocks)
                if total is not None and len(block) != total:
                    raise ValueError(f"{record} has {len(block)} of {total} bytes")
                payload, size = http_payload(block)
                label = (label or "").removeprefix("sha1:")
                if kind == "response" and label != digest(payload):
                    raise ValueError(f"{record} does not have the payload that its digest names")
                rows.append((record, kind, refers, url, label, size, payload))
            yield _batch(rows, _PAYLOAD)

    return whole.union(joined).mapInArrow(
        payloads, "record_id string, record_type string, refers_to string, url string, payload_digest string, "
                  "payload_bytes long, payload binary")


_SEGMENT = pa.schema([*((n, pa.string()) for n in ("record_id", "record_type", "refers_to", "url", "label", "origin")),
                      ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
_PAYLOAD = pa.schema([*((n, pa.string()) for n in ("record_id", "record_type", "refers_to", "url", "payload_digest")),
                      ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
