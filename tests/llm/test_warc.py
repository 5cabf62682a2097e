"""WARC files: exact round trips, copies as revisits, and archives from elsewhere.  All pages are made up."""

import gzip
import hashlib

from pyspark.sql import functions as F

from incidentflow.llm import warc


def captures(spark, rows):
    return (spark.createDataFrame(rows, "page long, url string, payload binary")
            .withColumn("record_id", F.concat(F.lit("urn:test:"), "page")))


def round_trip(spark, rows, path, segment=warc.SEGMENT):
    found = warc.with_revisits(captures(spark, rows), "page")
    named = found.withColumn("refers_to", F.concat(F.lit("urn:test:"), "refers_to"))
    warc.write_archive(named, path, segment=segment)
    return {r.record_id: r for r in warc.read_captures(spark, path).collect()}


def test_payloads_survive_segments_and_quoted_record_starts(spark, scratch):
    quoting = b"<p>WARC/1.1\r\nWARC-Type: response\r\n\r\n WARC/WARC/1.0\r\n</p>" * 40
    payloads = [None, b"", b"x", b"\xff\xfe\x00" * 7, quoting, "é😀".encode() * 3000, bytes(range(256)) * 300]
    rows = [(i, "http://a.example/WARC/1.1\r\nX: 1" if i % 2 else None, p) for i, p in enumerate(payloads)]
    for segment in (100, 1 << 20):
        got = round_trip(spark, rows, f"{scratch}/{segment}", segment)
        assert len(got) == len(rows)
        for i, url, payload in rows:
            r = got[f"urn:test:{i}"]
            assert (bytes(r.payload), r.payload_bytes) == (payload or b"", len(payload or b""))
            assert (r.payload_digest, r.record_type, r.intact) == (hashlib.sha1(payload or b"").hexdigest(), "response", True)
            assert r.url == (url and "http://a.example/WARC/1.1%0D%0AX:%201")


def test_only_large_copies_are_revisits_of_the_greatest_key(spark, scratch):
    large, small = b"a" * 1000, b"b" * 999
    rows = [(i, "http://a.example/", large) for i in range(5)] + [(i, None, small) for i in range(5, 8)]
    rows.append((9, None, b"c" * 2000))
    got = round_trip(spark, rows, f"{scratch}/a")
    for i in range(4):
        r = got[f"urn:test:{i}"]
        assert (r.record_type, r.refers_to, r.payload, r.payload_bytes) == ("revisit", "urn:test:4", None, 1000)
        assert (r.payload_digest, r.intact) == (hashlib.sha1(large).hexdigest(), True)
    assert {got[f"urn:test:{i}"].record_type for i in (4, 5, 6, 7, 9)} == {"response"}


def test_a_group_of_copies_with_most_rows_is_not_gathered_by_digest(spark, scratch):
    rows = spark.range(3000).select(
        F.col("id").alias("page"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.expr("string(id div 6)")).alias("text"))
    pages = rows.select("page", F.rpad("text", 1000, "-").cast("binary").alias("payload"))
    got = {r.page: r.refers_to for r in warc.with_revisits(pages, "page").collect()}
    assert got == {i: (None if i == 2999 else 2999) if i % 3 else (i + 3 if i % 6 == 0 else None) for i in range(3000)}


def test_empty_tables(spark, scratch):
    assert round_trip(spark, [], f"{scratch}/none") == {}


def test_archives_from_elsewhere(spark, scratch, tmp_path):
    body = b"hello " * 50
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body

    def entry(block, *lines, length=None):
        head = "\r\n".join(["WARC/1.0", *lines, f"content-length: {len(block) if length is None else length}"])
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    origin = "WARC-Segment-Origin-ID: <urn:a:2>"
    digest = f"WARC-Payload-Digest: sha1:{hashlib.sha1(body).hexdigest().upper()}"
    files = {"a.warc.gz": [
        entry(b"software: test", "WARC-Type: warcinfo", "WARC-Record-ID: <urn:a:0>"),
        entry(http, "WARC-Type: response", "WARC-Record-ID: <urn:a:1>", digest),
        entry(http[:60], "WARC-Type: response", "WARC-Record-ID: <urn:a:2>", "WARC-Segment-Number: 1"),
        entry(http[:60], "WARC-Type: response", "WARC-Record-ID: <urn:a:3>", "WARC-Segment-Number: 1"),
    ], "b.warc.gz": [
        entry(http[200:], "WARC-Type: continuation", "WARC-Record-ID: <urn:b:1>", origin,
              "WARC-Segment-Number: 10", f"WARC-Segment-Total-Length: {len(http)}"),
        *(entry(http[a:b], "WARC-Type: continuation", f"WARC-Record-ID: <urn:b:{n}>", origin, f"WARC-Segment-Number: {n}")
          for n, a, b in [(9, 195, 200), (2, 60, 100), (3, 100, 110), (4, 110, 120), (4, 110, 120), (5, 120, 130),
                          (6, 130, 140), (7, 140, 150), (8, 150, 195)]),
        entry(http, "WARC-Type: response", "WARC-Record-ID: <urn:b:4>", length=len(http) + 999),
    ]}
    for name, entries in files.items():
        # One gzip member for each record, as crawls write them.
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, entries)))
    got = {r.record_id: r for r in warc.read_captures(spark, str(tmp_path)).collect()}
    assert set(got) == {"urn:a:1", "urn:a:2", "urn:a:3", "urn:b:4"}
    assert {k: r.intact for k, r in got.items()} == {"urn:a:1": True, "urn:a:2": True, "urn:a:3": False, "urn:b:4": False}
    assert bytes(got["urn:a:1"].payload) == bytes(got["urn:a:2"].payload) == body
