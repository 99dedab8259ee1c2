"""WARC archives: one gzip member per record, written and read by many tasks.

A reader's task takes a byte range of a file. It looks for the bytes that open a gzip member,
checks each candidate by decoding its first bytes, and then reads record after record. It
owns the records that start inside its range, also where they end beyond it, so
every record is read once however a file is cut.

Files are opened through pyarrow's file systems: local and shared folders, and object
stores or HDFS where pyarrow has their client library.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.llm.grouping import saved, shared_folder

#: A task starts a new archive beyond this size.
FILE_BYTES = 1 << 30
#: Bytes of an archive that one reading task takes.
RANGE_BYTES = 16 << 20

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, the usual digest in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names an earlier page with this payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def parse_record(data: bytes) -> dict:
    """The fields of a decompressed record; a revisit record has no ``payload``."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = body[: int(fields["content-length"])].partition(b"\r\n\r\n")
    response = fields["warc-type"] == "response"

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {
        "page_id": page("warc-record-id"),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "payload_bytes": len(payload) if response else int(_headers(http)["content-length"]),
        "payload_digest": payload_digest(payload) if response else fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if response else None,
    }


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """The gzip member at an offset, decompressed, and the offset after it."""
    file.seek(at)
    unzip, parts = zlib.decompressobj(31), []
    while not unzip.eof:
        data = file.read(_READ)
        if not data:
            raise zlib.error("the archive ends inside a record")
        parts.append(unzip.decompress(data))
        at += len(data)
    return b"".join(parts), at - len(unzip.unused_data)


def _first_member(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Offset of the first record that starts in a range."""
    while start < end:
        file.seek(start)
        # A record's first header line is decoded from a few hundred bytes after its magic number.
        data = file.read(_READ + 512)
        at = data.find(_MAGIC)
        while 0 <= at < _READ and start + at < end:
            try:
                if zlib.decompressobj(31).decompress(data[at : at + 512], 7) == b"WARC/1.":
                    return start + at
            except zlib.error:
                pass
            at = data.find(_MAGIC, at + 1)
        start += _READ
    return None


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The records that start in a byte range of an archive."""
    at, size = _first_member(file, start, end), file.size()
    while at is not None and at < min(end, size):
        data, at = _member(file, at)
        yield parse_record(data)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, payload)`` to archives in ``folder``.

    Of the pages that share a payload of at least ``revisit_bytes``, those with the smallest
    id are written in full and the others refer to it. Returns ``file`` and ``size`` of the
    archives. A task that runs again writes files of its own, and only the files of the
    task that finished are returned. Null payloads count as empty; pages without an id
    refer to others but are never referred to.
    """
    filled = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    filled = filled.withColumn("digest", F.when(F.length("payload") >= revisit_bytes, F.sha1("payload")))
    shared = filled.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        sizes: dict[str, int] = {}
        file, name = None, ""
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for row in batch.slice(start, 64).to_pylist():
                    if file is None or sizes[name] >= FILE_BYTES:
                        if file is not None:
                            file.close()
                        name = f"{path}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                        file, sizes[name] = store.open_output_stream(name, compression=None), 0
                    earlier = row["original"] if row["original"] != row["page_id"] else None
                    zip_ = zlib.compressobj(4, wbits=31)
                    data = zip_.compress(record(row["page_id"], row["url"], row["payload"], earlier, date)) + zip_.flush()
                    file.write(data)
                    sizes[name] += len(data)
        if file is not None:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array(list(sizes), pa.string()), pa.array(list(sizes.values()), pa.int64())], names=["file", "size"])

    return saved(filled.join(shared, "digest", "left").drop("digest").mapInArrow(run, "file string, size long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of ``archives(file, size)``, read in ranges of ``RANGE_BYTES``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload``. A revisit has no payload but tells its size and digest.
    """
    ranges = archives.where("size > 0").select("file", F.explode(F.expr(f"sequence(0L, size - 1, {RANGE_BYTES}L)")).alias("start"))
    ranges = ranges.repartition(max(1, ranges.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["file"]) as file:
                    held: list[dict] = []
                    for found in read_range(file, row["start"], row["start"] + RANGE_BYTES):
                        held.append(found)
                        if len(held) == 256:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    return ranges.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the ``pages`` table under the session's checkpoint folder and list the records read back."""
    folder = f"{shared_folder(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    archives = write_archives(pages.select("page_id", "url", F.encode("html", "utf-8").alias("payload")), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
