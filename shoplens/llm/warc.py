"""Web archives (WARC 1.1) of pages: writing them with repeated payloads stored once, and reading them.

Every record is a gzip member of its own, so an archive can be read from start to end with one record in
memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.texts import open_folder, read, use_python
from shoplens.session import Scratch, work_path

#: Bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "page_id bigint, url string, payload_digest string, payload_bytes bigint, record_type string, refers_to bigint"


def record_id(page_id: int | None) -> str:
    """An id that holds the page's number, by which records refer to each other."""
    return f"<urn:uuid:{uuid.UUID(int=0 if page_id is None else 1 << 64 | page_id & 2**64 - 1)}>"


def page_of(identifier: str) -> int | None:
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    value = number & 2**64 - 1
    return None if not number >> 64 else value - (value >> 63 << 64)


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
                 refers_to: int | None, date: str) -> bytes:
    """One gzip member.  A revisit has no payload but the length and digest of the full one."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date)]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        head += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", SAME_PAYLOAD)]
    head += [("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{base32_sha1(hashlib.sha1(block).digest())}"),
             ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    member = zlib.compressobj(6, wbits=31)
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return member.compress(text.encode() + block + b"\r\n\r\n") + member.flush()


def members(stream, step: int = 1 << 20) -> Iterator[bytes]:
    """The gzip members of a stream, decompressed as they arrive."""
    left = stream.read(step)
    while left:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not left:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(left))
            left = member.unused_data if member.eof else stream.read(step)
        yield b"".join(parts)
        left = left or stream.read(step)


def read_records(stream) -> Iterator[tuple[dict, dict, bytes]]:
    """WARC headers, HTTP headers and payload of each record, in order.  The block is cut by its
    content length, and both digests are verified."""
    for member in members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        warc = dict(line.split(": ", 1) for line in lines)
        size = int(warc["Content-Length"])
        block = rest[:size]
        if not version.startswith("WARC/") or len(block) < size or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {warc.get('WARC-Record-ID')} isn't framed by its length")
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("WARC-Block-Digest", block)] + [("WARC-Payload-Digest", payload)] * (warc["WARC-Type"] == "response")
        for name, content in checks:
            if warc[name] != f"sha1:{base32_sha1(hashlib.sha1(content).digest())}":
                raise ValueError(f"record {warc['WARC-Record-ID']} doesn't match its {name}")
        yield warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``; null html: an empty payload) to archives in
    ``folder``, a shared one, and return their ``path`` and number of ``records``.

    Of pages with equal payloads of at least ``least`` bytes, that with the smallest id is stored and the
    others refer to it; rows that repeat that id are stored too.  Archives that a lost task left behind
    aren't in the result."""
    spark = pages.sparkSession
    use_python(spark)
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.unhex(F.sha1("payload")))
    stored = rows.where(F.length("payload") >= least).groupBy("digest").agg(F.min("page_id").alias("stored"))
    repeated = (F.length("payload") >= least) & ~F.col("page_id").eqNullSafe(F.col("stored"))
    rows = rows.join(stored, "digest", "left").select(
        "page_id", "url", F.length("payload").cast("long").alias("size"), "digest",
        F.when(repeated, F.col("stored")).alias("refers_to"), F.when(~repeated | F.col("stored").isNull(), F.col("payload")).alias("payload"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system, base = open_folder(folder)
                    system.create_dir(base, recursive=True)
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                out.write(write_record(row["page_id"], row["url"], row["payload"], row["size"], base32_sha1(row["digest"]), row["refers_to"], date))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        if done:
            paths, counts = zip(*done)
            yield pa.record_batch([pa.array(paths), pa.array(counts, pa.int64())], ["path", "records"])

    return Scratch(spark, "archives").store(rows.mapInArrow(write, "path string, records bigint"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """A row per record of the archives named by ``path``: what was written, with the ``payload`` unless
    ``payloads`` is off.  A record that is cut short or fails its digests ends the job."""
    spark = archives.sparkSession
    use_python(spark)
    names = ["page_id", "url", "payload_digest", "payload_bytes", "record_type", "refers_to"] + ["payload"] * payloads

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = open_folder(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as stream:
                for warc, http, payload in read_records(stream):
                    refers = warc.get("WARC-Refers-To")
                    rows.append((page_of(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 int(http["Content-Length"]), warc["WARC-Type"], page_of(refers) if refers else None, payload)[:len(names)])
                    held += len(payload) * payloads
                    if len(rows) == 10_000 or held > 1 << 24:
                        yield pack(rows)
                        rows, held = [], 0
            if rows:
                yield pack(rows)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    files = archives.select("path").repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path")
    return files.mapInArrow(scan, PAGE + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read them back: size, digest and kind of every record."""
    archives = write_archives(read(spark, root, "pages"), work_path(spark, "warc"))
    return read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
