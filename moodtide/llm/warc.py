"""Web archives: writing pages as WARC files and reading them back.

A page is an HTTP response with chunked transfer framing.  A long one is split
into a first segment and continuation records.  Of pages with equal payloads
only the first is stored; the others are revisit records that refer to it.
Reading parses whole archive files, brings the segments of a record together by
their origin id, checks the total length and undoes the transfer framing.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.session import stored

CRLF = "\r\n"
# Payloads below this are always stored: a revisit record would not be shorter.
SMALLEST_REVISITED = 100
# Content bytes of one record; longer responses continue in further records.
SEGMENT_BYTES = 1 << 20
RECORDS_PER_FILE = 4000
# Pages carry no time of capture; the format demands one.
DATE = "2025-01-01T00:00:00Z"

RECORDS = "origin string, segment int, total long, type string, refers_to string, digest string, uri string, block binary"
PAGES = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _text(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def _record(kind: Column | str, record_id: Column, fields: Column, block: Column) -> Column:
    """One record, without the two line ends that close it."""
    head = _text("WARC/1.1", CRLF, "WARC-Type: ", kind, CRLF, "WARC-Record-ID: ", record_id, CRLF, f"WARC-Date: {DATE}", CRLF)
    return F.concat(_text(head, fields, "Content-Length: ", F.octet_length(block), CRLF, CRLF).cast("binary"), block)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    segment_bytes: int = SEGMENT_BYTES, records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per row of ``pages`` to gzipped WARC files in folder ``path``.

    The payload is the page in UTF-8; a null page is empty.  Of equal payloads
    of at least 100 bytes the one with the smallest id is a response, and the
    others revisit it.  Rows that repeat an id are records of their own.  Line
    ends in an address are written as spaces.
    """
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.translate(F.coalesce(url_col, F.lit("")), CRLF, "  ").alias("uri"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long = rows.where(F.octet_length("payload") >= SMALLEST_REVISITED)
    copies = long.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(stored(copies.drop("n"), "page_copies"), "digest", "left")

    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    size = F.octet_length("payload")
    http = _text("HTTP/1.1 200 OK", CRLF, "Content-Type: text/html; charset=utf-8", CRLF)
    framed = F.concat(
        _text(http, "Transfer-Encoding: chunked", CRLF, CRLF).cast("binary"),
        F.when(size > 0, F.concat(_text(F.hex(size), CRLF).cast("binary"), F.col("payload"), F.lit(CRLF).cast("binary"))).otherwise(F.lit(b"")),
        _text("0", CRLF, CRLF).cast("binary"),
    )
    # A revisit keeps the headers of the response, which tell its length.
    content = F.when(revisit, _text(http, "Content-Length: ", size, CRLF, CRLF).cast("binary")).otherwise(framed)
    rows = rows.select("id", "uri", "digest", F.when(revisit, F.col("first")).alias("first"), content.alias("content"))
    total = F.octet_length("content")
    pieces = F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(total / segment_bytes)).cast("int"))
    rows = rows.select("*", total.alias("total"), F.explode(pieces).alias("n"))

    def page(i: Column, more: Column | str = "") -> Column:
        return _text("<urn:page:", F.coalesce(i.cast("string"), F.lit("none")), more, ">")

    split, n = F.col("total") > segment_bytes, F.col("n")
    block = F.when(~split, F.col("content")).otherwise(F.substring("content", (n - 1) * segment_bytes + 1, F.lit(segment_bytes)))
    fields = _text(
        "WARC-Target-URI: ", F.col("uri"), CRLF, "WARC-Payload-Digest: sha256:", F.col("digest"), CRLF,
        F.when(F.col("first").isNotNull(), _text("WARC-Refers-To: ", page(F.col("first")), CRLF, "WARC-Profile: identical-payload-digest", CRLF)).otherwise(""),
        F.when(split, _text("WARC-Segment-Number: ", n, CRLF)).otherwise(""),
        F.when(split & (n > 1), _text("WARC-Segment-Origin-ID: ", page(F.col("id")), CRLF)).otherwise(""),
        F.when(split & (n * segment_bytes >= F.col("total")), _text("WARC-Segment-Total-Length: ", F.col("total"), CRLF)).otherwise(""),
    )
    kind = F.when(n > 1, "continuation").when(F.col("first").isNotNull(), "revisit").otherwise("response")
    record_id = F.when(n > 1, page(F.col("id"), _text("/", n))).otherwise(page(F.col("id")))
    # The writer ends each row with the two line ends that close a record.
    records = rows.select(_record(kind, record_id, fields, block).cast("string").alias("value"))
    records.write.options(lineSep=CRLF + CRLF, maxRecordsPerFile=records_per_file, compression="gzip").text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an archive.  An
    archive that ends inside a record is an error."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    view, at = memoryview(data), 0
    while at < len(data):
        if data.startswith(b"\r\n", at):
            at += 2
            continue
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or not data.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        lines = data[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        if at > len(data):
            raise ValueError("the archive ends inside a record")
        yield fields, bytes(view[end + 4 : at])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Response, revisit and continuation records of all archives in ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        types = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for f, block in parse_records(content.as_py()):
                    if f["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    total = f.get("warc-segment-total-length")
                    rows.append((f.get("warc-segment-origin-id", f["warc-record-id"]), int(f.get("warc-segment-number", 1)),
                                 int(total) if total else None if "warc-segment-number" in f else len(block), f["warc-type"],
                                 f.get("warc-refers-to"), f.get("warc-payload-digest"), f.get("warc-target-uri"), block))
                    held += len(block)
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def http_payload(message: bytes) -> tuple[bytes, int]:
    """The body of an HTTP message without transfer framing, and its length: for
    a message that has only headers, the length that these state."""
    head, _, body = message.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip().lower() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding") != b"chunked":
        return body, int(fields.get(b"content-length", len(body)))
    chunks, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            break
        chunks.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size
        if len(chunks[-1]) != size or body[at : at + 2] != b"\r\n":
            raise ValueError("a transfer chunk is cut off")
        at += 2
    whole = b"".join(chunks)
    return whole, len(whole)


def _page_number(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_digest, payload_bytes,
    payload`` of every archived page.

    Segments are sorted by number behind their origin id, so a record is built
    from a run of rows.  Missing segments or a wrong total length are an error.
    A revisit has no payload of its own; its digest and length are those of the
    page that it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PAGES.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        key, open_records = None, []
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                origin, segment, total, _, _, digest, _, block = row
                if key != (origin, digest):
                    if open_records:
                        raise ValueError(f"the last segment of {key[0]} is missing")
                    key = origin, digest
                if segment == 1:
                    open_records.append((row, []))
                # Rows that repeat an id and a payload give equal segments.
                record = next((r for r in open_records if len(r[1]) == segment - 1), None)
                if record is None:
                    raise ValueError(f"segment {segment} of {origin} does not follow on")
                (_, _, _, kind, refers_to, _, uri, _), blocks = record
                blocks.append(block)
                if total is None:
                    continue
                if sum(map(len, blocks)) != total:
                    raise ValueError(f"{origin} does not have its total length")
                payload, size = http_payload(b"".join(blocks))
                done.append((_page_number(origin), uri or None, kind, _page_number(refers_to), (digest or "").rpartition(":")[2] or None, size, payload))
                open_records.remove(record)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        if open_records:
            raise ValueError(f"the last segment of {key[0]} is missing")

    records = read_records(spark, path)
    return records.repartition("origin").sortWithinPartitions("origin", "digest", "segment").mapInArrow(run, PAGES)
