"""Web captures in WARC files: write them, read them back, and put segmented records together.

Files are written by Spark's text writer, one gzip file for each task, so they appear only when
their task commits and any file system that Spark knows will do.  Reading cuts the files where
records start.  A compressed file is one ordered stream, so a capture that quotes such a start
is put together again by its length.

Blocks over a given size are cut into segments.  On reading, continuation records are grouped
by the record they continue, ordered by segment number and checked against the total length
before the chunked transfer framing comes off.  Each step holds one capture at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentflow.llm.frames import beside_group, bounded_batches, written

#: What every record starts with; the minor version follows.
VERSION = b"WARC/1."
END = b"\r\n"
#: Bytes of a block that go into one record, and bytes of a chunk in the transfer framing.
SEGMENT, CHUNK = 32 * 1024, 8 * 1024
#: Payloads from this size on are stored once; a copy becomes a revisit of the stored one.
REVISIT_FROM = 1000
#: Bytes of blocks that are handed to Spark at a time.
HANDED = 1 << 22

HEADERS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "url",
           "WARC-Date": "captured_at", "WARC-Payload-Digest": "payload_digest", "WARC-Refers-To": "refers_to",
           "WARC-Segment-Origin-ID": "origin_id", "WARC-Segment-Number": "segment",
           "WARC-Segment-Total-Length": "total_length", "Content-Length": "length"}
_COLUMN_OF = {name.lower(): column for name, column in HEADERS.items()}
_RECORD = pa.schema([(c, pa.string()) for c in HEADERS.values()] + [("block", pa.binary())])
_CAPTURE = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                      ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("intact", pa.bool_())])
_SPARK_TYPES = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long", pa.bool_(): "boolean"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_SPARK_TYPES[f.type]}" for f in schema)


def _handed(rows: Iterable[dict], schema: pa.Schema, sized: str) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a few megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[sized] or b"")
        if size >= HANDED or len(held) >= 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


# -- writing ------------------------------------------------------------------------------------

def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    chunks = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])


def _header_value(value: object) -> str:
    """Signs that would end a header line are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record without the last line end, which the text writer adds."""
    lines = [f"{name}: {_header_value(value)}" for name, value in headers.items() if value is not None]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode("utf-8", "replace")
    return b"".join([VERSION, b"1\r\n", head, END, END, block, END])


def capture_records(row: dict, date: str, segment: int) -> Iterator[bytes]:
    """The records of one capture: one, or a first segment and its continuations."""
    identity = f"<{row['record_id']}>"
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    headers = {"WARC-Type": "response", "WARC-Record-ID": identity, "WARC-Date": date,
               "WARC-Target-URI": row["url"], "WARC-Payload-Digest": digest,
               "Content-Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if row["refers_to"] is not None:
        # A revisit keeps the headers of the response, which tell the size of what it leaves out.
        headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{row['refers_to']}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield record(headers, http + b"Content-Length: %d\r\n\r\n" % row["payload_bytes"])
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(row["payload"] or b"")
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    if len(parts) > 1:
        headers["WARC-Segment-Number"] = 1
    yield record(headers, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{row['record_id']}:{number}>",
                      "WARC-Date": date, "WARC-Segment-Origin-ID": identity, "WARC-Segment-Number": number,
                      "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_archive(captures: DataFrame, path: str, captured_at: datetime | None = None, segment: int = SEGMENT) -> None:
    """Write one response or revisit for each row to new WARC files below ``path``.

    ``captures`` has record_id (a URI), url, payload (binary), payload_bytes, payload_digest
    (hex SHA-1) and refers_to: the record_id of the response with the same payload, or null for
    a response.  All captures carry one date, by default the present.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _handed(({"value": r} for row in rows for r in capture_records(row, date, segment)),
                           pa.schema([("value", pa.binary())]), "value")

    columns = ["record_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to"]
    bounded_batches(captures.sparkSession)
    (captures.select(*columns).mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


def with_revisits(captures: DataFrame, key: str, least: int = REVISIT_FROM) -> DataFrame:
    """``captures`` with payload_bytes, payload_digest and refers_to.

    Of captures with equal payloads (binary column ``payload``) of ``least`` bytes or more, the
    one with the greatest ``key`` is stored and the others refer to it.  A null key is never
    referred to and refers to nothing.  Payloads themselves are not shuffled to find copies.
    """
    measured = captures.withColumns({"payload_bytes": F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long"),
                                     "payload_digest": F.sha1(F.coalesce("payload", F.lit(b"")))})
    light = written(measured.where((F.col("payload_bytes") >= least) & F.col(key).isNotNull())
                    .select(key, "payload_digest").distinct(), "warc_digests")
    groups = written(light.groupBy("payload_digest").agg(F.max(key).alias("refers_to"), F.count("*").alias("copies"))
                     .where("copies > 1"), "warc_copies")
    revisits = (beside_group(light, groups, "payload_digest", "copies").where(F.col(key) != F.col("refers_to"))
                .select(key, "payload_digest", "refers_to"))
    return measured.join(revisits, [key, "payload_digest"], "left")


# -- reading ------------------------------------------------------------------------------------

def _parsed_head(head: bytes) -> dict[str, str | None]:
    found = dict.fromkeys(HEADERS.values())
    for line in head.split(END)[1:]:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        column = _COLUMN_OF.get(name.strip().lower())
        if column:
            found[column] = value.strip()
    for column in ("record_id", "refers_to", "origin_id"):
        found[column] = found[column] and found[column].strip("<>")
    return found


def records_of(pieces: Iterable[tuple[str, bytes]]) -> Iterator[dict]:
    """Records from (file, piece) pairs: files in order, cut at every ``VERSION``.

    A record goes on in the next piece until it has the bytes it announces.  What stands before
    the first record of a file is left out; a record that a file breaks off is returned short.
    """
    file, raw, head, start = None, bytearray(), None, 0

    def finished() -> dict:
        return {**head, "block": bytes(raw[start:start + int(head["length"] or 0)])}

    for name, piece in pieces:
        if name != file:
            if head:
                yield finished()
            file, raw, head = name, None, None  # the first piece precedes the first record
            continue
        if head and len(raw) - start >= int(head["length"] or 0):
            yield finished()
            raw, head = None, None
        if raw is None:
            raw = bytearray(piece)
        else:
            raw += VERSION + piece
        if not head and (end := raw.find(END + END)) >= 0:
            head, start = _parsed_head(bytes(raw[:end])), end + 4
    if head:
        yield finished()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip WARC files below ``path``: its headers as text, and its block."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((file.as_py(), piece.as_py()) for batch in batches for file, piece in zip(*batch.columns))
        yield from _handed(records_of(pieces), _RECORD, "block")

    bounded_batches(spark)
    return (spark.read.option("lineSep", VERSION.decode()).option("pathGlobFilter", "*.gz").text(path)
            .select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(parse, _ddl(_RECORD)))


def unchunked(body: bytes) -> tuple[bytes, bool]:
    """The payload in a chunked body, and whether the framing is whole."""
    found, at = [], 0
    while (end := body.find(END, at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        found.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
        if size == 0 or len(found[-1]) < size:
            return b"".join(found), size == 0
    return b"".join(found), False


def capture_of(segments: list[dict]) -> dict:
    """The capture in one record or in its segments, which come in order."""
    first, last = segments[0], segments[-1]
    block = b"".join(s["block"] for s in segments)
    numbers = [int(s["segment"] or 1) for s in segments]
    expected = last["total_length"] if len(segments) > 1 else last["length"]
    whole = numbers == list(range(1, len(numbers) + 1)) and expected == str(len(block))
    if first["segment"] is not None and len(segments) == 1:
        whole = False  # its continuations are missing
    head, _, body = block.partition(END + END)
    http = dict(line.lower().split(b":", 1) for line in head.split(END)[1:] if b":" in line)
    kept = {c: first[c] for c in ("record_id", "record_type", "url", "refers_to")}
    stated = (first["payload_digest"] or "").partition(":")[2]
    digest = base64.b32decode(stated).hex() if len(stated) == 32 else stated.lower() or None
    if first["record_type"] == "revisit":
        size = http.get(b"content-length", b"").strip()
        return {**kept, "payload": None, "payload_bytes": int(size) if size.isdigit() else None,
                "payload_digest": digest, "intact": whole}
    if http.get(b"transfer-encoding", b"").strip() == b"chunked":
        body, framed = unchunked(body)
        whole &= framed
    found = hashlib.sha1(body).hexdigest()
    return {**kept, "payload": body, "payload_bytes": len(body), "payload_digest": found,
            "intact": whole and digest in (None, found)}


def _captures(rows: Iterable[dict]) -> Iterator[dict]:
    """Captures from records in which segments of one record follow each other by number."""
    held: list[dict] = []
    for row in rows:
        if held and (row["segment"] is None or row["origin_id"] != held[0]["origin_id"]):
            yield capture_of(held)
            held = []
        if not held or row["segment"] != held[-1]["segment"]:  # a repeated segment counts once
            held.append(row)
    if held:
        yield capture_of(held)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit of the gzip WARC files below ``path``.

    Returns record_id, record_type, url, refers_to, payload, payload_bytes, payload_digest (hex)
    and intact: whether length, framing and digest are as announced.  The payload of a revisit is
    null; its size and digest are those that the revisit states.  Segments may lie in any of the
    files; a capture without its first one is left out.  Requests and other records are skipped.
    """
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _handed((c for c in _captures(rows) if c["record_type"] in ("response", "revisit")), _CAPTURE, "payload")

    records = read_records(spark, path)
    single = records.where("segment is null")
    parts = (records.where("segment is not null").withColumn("origin_id", F.coalesce("origin_id", "record_id"))
             .repartition("origin_id").sortWithinPartitions("origin_id", F.col("segment").try_cast("long")))
    return (single.mapInArrow(assemble, _ddl(_CAPTURE))
            .unionByName(parts.mapInArrow(assemble, _ddl(_CAPTURE))))
