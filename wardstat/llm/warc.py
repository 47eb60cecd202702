"""Write web pages as dictionary-compressed WARC archives and read them back.

Each archive (``.warc.zst``) starts with a skippable frame that holds a
Zstandard dictionary built from the first records of that archive; every
record follows as a frame of its own, so single records can be read with the
dictionary alone.  Tasks write archives straight to the shared folder under
names of their own, and a manifest lists those of the tasks that succeeded, so
a lost executor or a repeated task leaves nothing that is read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.materialize import materialize
from wardstat.session import checkpoint_dir

#: The magic number of a skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Bytes of records from which a dictionary is built, and after which an archive is closed.
SAMPLE_BYTES, ARCHIVE_BYTES = 4 << 20, 256 << 20
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, record_type string, refers_to long, url string, payload binary, "
           "payload_bytes long, payload_digest string")


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page: dict, date: str) -> bytes:
    """A WARC/1.1 record: the HTTP header, and the payload unless it is a revisit."""
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = page["refers_to"] is not None
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe='%/:=&?~#+!$,;@()*[]')}")
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_urn(page['refers_to'])}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """None if the sample is too small to build a dictionary from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=1024, d=8)
    except zstandard.ZstdError:
        return None


class _Archive:
    """An open archive; records wait until there are enough for a dictionary."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, name = pyarrow.fs.FileSystem.from_uri(self.path)
        files.create_dir(name.rpartition("/")[0])
        self.file, self.waiting, self.size, self.count = files.open_output_stream(name, compression=None), [], 0, 0
        self.compressor: zstandard.ZstdCompressor | None = None

    def start(self) -> None:
        dictionary = _dictionary(self.waiting)
        if dictionary:
            data = dictionary.as_bytes()
            self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
        for item in self.waiting:
            self.file.write(self.compressor.compress(item))
        self.waiting = []

    def add(self, item: bytes) -> None:
        self.size, self.count = self.size + len(item), self.count + 1
        if self.compressor:
            self.file.write(self.compressor.compress(item))
        else:
            self.waiting.append(item)
            if self.size >= SAMPLE_BYTES:
                self.start()

    def close(self) -> tuple[str, int]:
        if not self.compressor:
            self.start()
        self.file.close()
        return self.path, self.count


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads of at least ``min_bytes``
    bytes, all but those with the smallest page_id refer to that one.

    Only ids and digests are grouped, never payloads.  Rows whose page_id is
    null or repeats the smallest are responses.  A column already named
    ``refers_to`` is replaced."""
    keyed = pages.drop("refers_to").withColumn("_digest", F.sha1("payload"))
    first = keyed.filter(F.octet_length("payload") >= min_bytes).groupBy("_digest") \
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last")) \
        .filter(F.col("refers_to") < F.col("_last"))
    later = keyed.select("page_id", "_digest").join(first, "_digest") \
        .filter(F.col("page_id") > F.col("refers_to")).select("page_id", "_digest", "refers_to").distinct()
    return keyed.join(later, ["page_id", "_digest"], "left").drop("_digest")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, payload, refers_to) rows and return the manifest
    (path, records).  ``folder`` is on storage that all executors share."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for i in range(len(batch)):
                archive = archive or _Archive(folder)
                archive.add(record(batch.slice(i, 1).to_pylist()[0], date))
                if archive.size >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["path", "records"])

    rows = pages.select("page_id", "url", "payload", "refers_to")
    return materialize(rows.mapInArrow(write, "path string, records long"), "manifest")


def _header(stream: io.BufferedReader) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def read_records(file: pa.NativeFile) -> Iterator[dict]:
    """The records of one archive in order; a damaged payload is an error."""
    magic, size = struct.unpack("<II", file.read(8))
    data = file.read(size) if magic == DICTIONARY_FRAME else b""
    if not data:
        file.seek(0)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
    stream = io.BufferedReader(decompressor.stream_reader(file, read_across_frames=True), 1 << 20)
    while stream.peek(1):
        head = _header(stream)
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
        yield {"page_id": _page_id(head["WARC-Record-ID"]), "record_type": kind,
               "refers_to": _page_id(head["WARC-Refers-To"]) if kind == "revisit" else None,
               "url": head.get("WARC-Target-URI"), "payload": payload if kind == "response" else None,
               "payload_bytes": int(_header(io.BytesIO(http + b"\r\n\r\n"))["Content-Length"]),
               "payload_digest": digest}


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records of the archives that a manifest lists, a row each; a task per archive."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            files, name = pyarrow.fs.FileSystem.from_uri(path)
            with files.open_input_file(name) as file:
                rows, size = [], 0
                for row in read_records(file):
                    rows.append(row)
                    size += row["payload_bytes"]
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet") \
        .select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    manifest = write_archives(find_revisits(pages), f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}")
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
