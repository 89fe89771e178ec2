"""Web archives (WARC): a writer that stores equal payloads once, and a splittable reader.

Archives are written with one gzip member per record. The reader divides files
into byte ranges. A task looks for gzip magic in its range, accepts a
candidate when its first bytes decode to a WARC header, and owns the records
that start inside the range, reading past its end to finish the last one.

Tasks open files through ``pyarrow.fs``, which covers local and mounted
folders, HDFS and the common object stores.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm.storage import new_folder, settle

GZIP_MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 64 << 20
READ_BYTES = 1 << 20
INFLATE_BYTES = 8 << 10
COMPRESSION_LEVEL = 6

FILES_SCHEMA = "path string, bytes long, records long"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
    "payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    """One uncompressed record; a revisit keeps the HTTP headers and leaves the payload out."""
    payload = (row["payload"] or "").encode()
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:record:{row['record_id']}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:record:{row['refers_to']}>")
    return ("\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _write(folder: str, level: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, path, count, size = None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    # Each attempt of a task writes a file of its own; only the files of
                    # attempts that Spark commits are listed for readers.
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    store, inner = fs.FileSystem.from_uri(path)
                    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                    out = store.open_output_stream(inner, compression=None)
                member = zlib.compressobj(level, zlib.DEFLATED, 31)
                data = member.compress(_record(row, date)) + member.flush()
                out.write(data)
                count, size = count + 1, size + len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [count]})

    return write


def write_archives(
    pages: DataFrame, folder: str, deduplicate_from: int = 0, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Write a record for each row of ``pages`` and return the list of archive files.

    Of records with equal payloads of at least ``deduplicate_from`` bytes, the
    one with the largest ``page_id`` is a response and the others revisit it.
    The payload is ``html`` in UTF-8; null counts as empty. A row without
    ``page_id`` is a response. Other columns than ``page_id``, ``url`` and
    ``html`` are not read.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", F.col("html").alias("payload"), F.sha1(payload).alias("digest"))
    leaders = (
        pages.where(F.octet_length(payload) >= deduplicate_from)
        .select("page_id", F.sha1(payload).alias("digest"))
        .groupBy("digest").agg(F.max("page_id").alias("leader"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "leader")
    )
    records = rows.join(leaders, "digest", "left").select(
        F.col("page_id").alias("record_id"), "url", "payload",
        F.when(F.col("page_id") < F.col("leader"), F.col("leader")).alias("refers_to"),
    )
    return settle(records.mapInArrow(_write(folder, level), FILES_SCHEMA), "archive-list")


class _Window:
    """A file's bytes from a position on, read in pieces of at least ``READ_BYTES``."""

    def __init__(self, source: pa.NativeFile, start: int):
        self._source, self._kept, self._offset, self._place = source, b"", start, 0
        source.seek(start)

    @property
    def at(self) -> int:
        """Position in the file."""
        return self._offset + self._place

    def peek(self, size: int) -> bytes:
        """The next ``size`` bytes, fewer at the file's end."""
        if len(self._kept) - self._place < size:
            more = self._source.read(max(READ_BYTES, size))
            self._offset, self._kept, self._place = self.at, self._kept[self._place:] + more, 0
        return self._kept[self._place:self._place + size]

    def skip(self, size: int) -> None:
        self._place += size

    def find(self, mark: bytes) -> bool:
        """Move to the next occurrence of ``mark``; False when the file has none left."""
        while len(self.peek(len(mark))) == len(mark):
            found = self._kept.find(mark, self._place)
            if found >= 0:
                self._place = found
                return True
            self._place = len(self._kept) - len(mark) + 1
        return False


def _starts_record(data: bytes) -> bool:
    """Whether a gzip member begins here whose content begins like a WARC record."""
    try:
        head = zlib.decompressobj(31).decompress(data, 256)
    except zlib.error:
        return False
    return re.match(rb"WARC/\d\.\d\r\n[A-Za-z-]+:", head) is not None


def _member(window: _Window) -> bytes:
    """Decode the gzip member at the window's position and move behind it."""
    inflate, parts = zlib.decompressobj(31), []
    while not inflate.eof:
        data = window.peek(INFLATE_BYTES)
        if not data:
            raise EOFError("the archive ends inside a record")
        parts.append(inflate.decompress(data))
        window.skip(len(data) - len(inflate.unused_data))
    return b"".join(parts)


def _identifier(value: str | None) -> str | None:
    return value and value.strip("<>").removeprefix("urn:record:")


def parse_record(data: bytes) -> dict:
    """Fields of a decoded record. The HTTP headers give a revisit's full payload size."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    declared = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    return {
        "record_id": _identifier(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": _identifier(fields.get("WARC-Refers-To")),
        "payload_bytes": int(declared[1]) if revisit and declared else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


def read_range(source: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The records whose gzip members start in ``[start, end)``."""
    window = _Window(source, start)
    while window.find(GZIP_MAGIC) and window.at < end:
        if _starts_record(window.peek(INFLATE_BYTES)):
            yield parse_record(_member(window))
        else:
            window.skip(1)


def _read(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for part in batch.to_pylist():
                store, inner = fs.FileSystem.from_uri(part["path"])
                rows, size = [], 0
                with store.open_input_file(inner) as source:
                    for record in read_range(source, part["start"], part["end"]):
                        size += record["payload_bytes"] if with_payload else 0
                        rows.append(record if with_payload else record | {"payload": None})
                        if len(rows) == 1000 or size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """Read the records of archive files given by ``path`` and ``bytes``.

    Files larger than ``split_bytes`` are read by several tasks. An empty file
    has no records; a truncated last record is an error.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes))).alias("start")
    ranges = files.select("path", starts).withColumn("end", F.col("start") + split_bytes)
    dealt = ranges.repartition("path", "start")
    return dealt.mapInArrow(_read(with_payload), RECORD_SCHEMA)


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    records = read_archives(write_archives(pages, new_folder(spark, "archives")), with_payload=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri",
    )
