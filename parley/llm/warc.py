"""Web archives: write pages as WARC records, normalise whole-file gzip archives, read by offset.

Crawlers often gzip a whole archive as one stream, which can only be read from its start.
``normalise`` inflates each such stream once, rewrites every record as a gzip member of its own and
returns an index of member offsets, so later jobs fetch single records.  One task handles one archive,
and copies payloads through in pieces.

Archives live in a folder that all executors reach (a local path, ``file:``, ``hdfs:``, ``s3:`` or
``gs:``).  Each attempt of a task writes a file of its own, and only the rows that Spark commits
name an archive: leftovers of a lost executor are never read.

A null payload is written as an empty one, a null address is left out.  A null key gives a record
without a key, and rows with equal keys each keep their own record.  No pages give no archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.plans.common import work_root

PIECE_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
REVISIT_LEAST_BYTES = 1000
KEY_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVE_SCHEMA = "archive string, records long"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"
RECORD_SCHEMA = (
    "record_key long, target_uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, record_id string"
)


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_LEAST_BYTES) -> DataFrame:
    """Adds ``payload_digest`` (hex SHA-1) and ``refers_to`` to ``record_key, target_uri, payload``.

    Of equal payloads of at least ``least_bytes``, the one with the largest key is stored in full and
    the others refer to it; ``refers_to`` is null for records stored in full.
    """
    pages = pages.select("record_key", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn(
        "payload_digest", F.sha1("payload")
    )
    repeated = (
        pages.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("record_key").alias("stored_key"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1 AND stored_key IS NOT NULL")
        .drop("copies")
    )
    # Which record refers to which is settled on keys and digests.  Payloads then meet it by both, so that a
    # payload that half of all pages share does not go to one task.
    other = ~F.col("record_key").eqNullSafe(F.col("stored_key"))
    revisits = (
        pages.select("record_key", "payload_digest").distinct().join(repeated, "payload_digest").filter(other)
        .select(F.col("record_key").alias("key"), F.col("payload_digest").alias("digest"), F.col("stored_key").alias("refers_to"))
    )
    same = F.col("record_key").eqNullSafe(F.col("key")) & (F.col("payload_digest") == F.col("digest"))
    return pages.join(revisits, same, "left").select("record_key", "target_uri", "payload", "payload_digest", "refers_to")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _base32(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _record(page: dict, date: str) -> tuple[bytes, bytes]:
    """The headers and the block of one page's WARC record, without its closing blank lines."""
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    key = "" if page["record_key"] is None else page["record_key"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{KEY_URN}{key}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": _base32(page["payload_digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["target_uri"] is not None:
        fields["WARC-Target-URI"] = quote(page["target_uri"], safe="!#$%&'()*+,/:;=?@[]~")
    if revisit:
        fields |= {"WARC-Refers-To": f"<{KEY_URN}{page['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode(), block


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes the rows of ``with_revisits`` as archives, each one gzip stream; returns a row per archive.

    A task starts a new archive once one holds ``archive_bytes`` of text.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, records = None, 0
        for batch in batches:
            for at in range(batch.num_rows):
                (page,) = batch.slice(at, 1).to_pylist()
                if out is None:
                    name, written, records = f"crawl-{uuid.uuid4().hex}.warc.gz", 0, 0
                    target = store.open_output_stream(f"{root}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=target, mode="wb", compresslevel=6, filename="", mtime=0)
                head, block = _record(page, date)
                out.write(head)
                out.write(block)
                out.write(b"\r\n\r\n")
                records += 1
                written += len(head) + len(block)
                if written >= archive_bytes:
                    out.close()
                    target.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            target.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})

    return pages.mapInArrow(write, ARCHIVE_SCHEMA)


def _fields(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str]] | None:
    """The raw header and the fields of the next record, or None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    raw, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(raw) + b"\r\n", fields


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites each gzip archive named in ``archive`` with one gzip member per record.

    Returns the offset index: a row per record with its new archive, offset and length.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_store, root = _open(folder)
        target_store.create_dir(root, recursive=True)
        for archive in (x for batch in batches for x in batch.column("archive").to_pylist()):
            store, path = _open(archive)
            name = f"{folder}/records-{uuid.uuid4().hex}.warc.gz"
            index, offset = [], 0
            with store.open_input_stream(path, compression=None) as source, target_store.open_output_stream(_open(name)[1], compression=None) as out:
                stream = gzip.GzipFile(fileobj=source, mode="rb")
                while (record := _fields(stream)) is not None:
                    raw, fields = record
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    length = out.write(packer.compress(raw))
                    left = int(fields["content-length"])
                    while left:
                        piece = stream.read(min(left, PIECE_BYTES))
                        if not piece:
                            raise EOFError(f"{archive} ends within a record")
                        left -= len(piece)
                        length += out.write(packer.compress(piece))
                    length += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    index.append((name, offset, length, fields["warc-record-id"], fields["warc-type"]))
                    offset += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*index) if index else [()] * 5, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["archive", "offset", "length", "record_id", "record_type"],
            )

    return archives.select("archive").mapInArrow(rewrite, INDEX_SCHEMA)


def _key(record_id: str | None) -> int | None:
    """The record key within an id that ``write_archives`` gave; None for ids of other writers."""
    name = (record_id or "").strip("<>")
    digits = name.removeprefix(KEY_URN)
    return int(digits) if name.startswith(KEY_URN) and digits else None


def _payload(fields: dict[str, str], block: bytes) -> tuple[int | None, str | None, bytes | None]:
    """Size, SHA-1 and bytes of a record's payload: the body of an HTTP message, or the whole block of other records."""
    stream, http = io.BytesIO(block), {}
    if fields.get("content-type", "").startswith("application/http"):
        _, http = _fields(stream) or (b"", {})
    if fields["warc-type"] == "revisit":
        size, (algorithm, _, digest) = http.get("content-length", ""), fields.get("warc-payload-digest", "").partition(":")
        return int(size) if size.isdigit() else None, base64.b32decode(digest).hex() if algorithm == "sha1" else None, None
    payload = stream.read()
    return len(payload), hashlib.sha1(payload).hexdigest(), payload


def read_records(index: DataFrame) -> DataFrame:
    """Fetches the records of an offset index, of whatever type and writer.

    A revisit has its payload's size and digest as far as its headers tell them, not its bytes.  Records of other writers
    have a ``record_id``, but no key.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]
        for batch in batches:
            rows, held = [], 0
            for entry in batch.select(["archive", "offset", "length"]).to_pylist():
                if entry["archive"] != opened:
                    if source is not None:
                        source.close()
                    opened = entry["archive"]
                    store, path = _open(opened)
                    source = store.open_input_file(path)
                source.seek(entry["offset"])
                stream = io.BytesIO(zlib.decompress(source.read(entry["length"]), 31))
                _, fields = _fields(stream)
                size, digest, payload = _payload(fields, stream.read(int(fields["content-length"])))
                refers_to = _key(fields.get("warc-refers-to"))
                rows.append((_key(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], refers_to, size, digest, payload, fields["warc-record-id"]))
                held += len(payload or b"")
                if held >= 8 * PIECE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
        if source is not None:
            source.close()

    return index.mapInArrow(read, RECORD_SCHEMA)


def archive_and_index(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``record_key, target_uri, payload`` as archives below a folder, normalises them, returns the stored index."""
    spark = pages.sparkSession
    write_archives(with_revisits(pages), f"{folder}/crawl").write.parquet(f"{folder}/crawl-archives")
    written = spark.read.parquet(f"{folder}/crawl-archives")
    # A range of its own for each archive: the rows are few, but each stands for a file's worth of work.
    archives = written.repartitionByRange(max(1, written.count()), "archive")
    normalise(archives, f"{folder}/records").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from its archive: payload size and digest, and what it refers to."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        F.col("page_id").alias("record_key"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload")
    )
    return read_records(archive_and_index(pages, work_root(spark, "warc"))).select(
        F.col("record_key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"
    )
