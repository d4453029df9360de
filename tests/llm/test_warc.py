import gzip
import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import types as T

from parley.llm import warc
from tests.llm.rows import stored

PAGES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("html", T.StringType()), T.StructField("offset", T.LongType())])


def expected(pages):
    full = defaultdict(list)
    for key, _, html in pages:
        if key is not None and len((html or "").encode()) >= 1000:
            full[html].append(key)
    out = []
    for key, _, html in pages:
        data = (html or "").encode()
        stored_key = max(full.get(html, [key]), key=lambda k: -1 if k is None else k) if len(data) >= 1000 else key
        revisit = stored_key != key
        out.append((key, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", stored_key if revisit else None))
    return sorted(out, key=repr)


def test_pages_come_back_as_written(spark, scratch):
    large = "<p>é</p>" * 400
    pages = [
        (1, "http://a.example/x y\r\nz", large), (2, None, large), (3, "http://b.example/é", large), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", ""),
        (8, "u", "\r\n\r\nWARC/1.1\r\n" * 100), (None, "u", "no key"), (9, "u", "x" * 3_000_000), (9, "u", "x" * 3_000_000), (10, "u", "a" * 1000), (11, "u", "a" * 1000), (12, "u", "a" * 999), (13, "u", "a" * 999),
    ]
    folder = stored(spark, f"{scratch}/t", pages=spark.createDataFrame([(*p, 5) for p in pages], PAGES))
    got = [tuple(r)[:5] for r in warc.page_records(spark, folder).collect()]
    assert sorted(got, key=repr) == expected(pages)


def test_every_record_is_its_own_member_and_streams_inflate_to_the_same_bytes(spark, scratch):
    rows = [(k, f"http://a.example/{k}", f"<p>{k}</p>".encode() * (k + 1)) for k in range(30)]
    pages = spark.createDataFrame(rows, "record_key long, target_uri string, payload binary").repartition(2)
    index = warc.archive_and_index(pages, f"{scratch}/warc").collect()
    crawl = spark.read.parquet(f"{scratch}/warc/crawl-archives").collect()
    before = b"".join(sorted(gzip.open(r.archive).read() for r in crawl))
    archives = {r.archive for r in index}
    assert len(index) == 30 and sum(r.records for r in crawl) == 30
    assert b"".join(sorted(gzip.open(a).read() for a in archives)) == before
    for r in index:
        with open(r.archive, "rb") as f:
            f.seek(r.offset)
            member = zlib.decompressobj(31)
            record = member.decompress(f.read(r.length))
            assert member.eof and record.startswith(b"WARC/1.1\r\n") and r.record_id.encode() in record


def test_archives_of_other_writers(spark, scratch):
    # Made-up records as crawlers write them: an info record first, requests, and a response without a length.
    def record(kind, block, content_type="application/http; msgtype=response", **fields):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", "Content-Type": content_type, "Content-Length": len(block), **fields}
        return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"

    body = b"<p>a</p>\r\n\r\n"
    records = [
        record("warcinfo", b"software: made up\r\n", "application/warc-fields"), record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
        record("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body), record("revisit", b"", **{"WARC-Refers-To": "<urn:uuid:response>"}),
        record("metadata", b"", "text/plain"),
    ]
    for name, content in (("full", b"".join(records)), ("empty", b"")):
        with gzip.open(f"{scratch}/{name}.warc.gz", "wb") as out:
            out.write(content)
    archives = spark.createDataFrame([(f"{scratch}/full.warc.gz",), (f"{scratch}/empty.warc.gz",)], "archive string")
    warc.normalise(archives, f"{scratch}/records").write.parquet(f"{scratch}/index")
    found = {r.record_type: r for r in warc.read_records(spark.read.parquet(f"{scratch}/index")).collect()}
    assert {k: r.payload for k, r in found.items()} == {"warcinfo": b"software: made up\r\n", "request": b"", "response": body, "revisit": None, "metadata": b""}
    assert all(r.record_id == f"<urn:uuid:{k}>" and r.record_key is None for k, r in found.items())
    assert found["response"].payload_bytes == len(body) and found["revisit"].payload_bytes is None


def test_no_pages(spark, scratch):
    folder = stored(spark, f"{scratch}/t", pages=spark.createDataFrame([], PAGES))
    assert warc.page_records(spark, folder).count() == 0
