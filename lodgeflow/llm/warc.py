"""WARC archives compressed with a Zstandard dictionary of their own.

An archive begins with a skippable frame that holds a dictionary built from its
records; each record follows as a frame of its own, so a reader can start at any
record.  A payload that occurs more than once is stored once, as a response, and
every other record of it revisits that one.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.staging import stage

# The skippable frame that readers of such archives look for.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10

# Payload bytes after which a task closes an archive and begins the next.
ARCHIVE_BYTES = 48 << 20

# Bytes of records, evenly spread over the archive, that its dictionary is built from.
SAMPLE_BYTES = 4 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ID = "urn:x-page:"
_RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the response's HTTP header and leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() if refers_to is not None else http.encode() + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda sign: f"%{ord(sign[0]):02X}", url or "") or f"{_ID}{page_id}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The columns of one record, its payload measured anew where it has one."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    page_id = int(fields["WARC-Record-ID"][len(_ID) + 1 : -1])
    if kind == "response":
        return page_id, fields["WARC-Target-URI"], kind, None, payload_digest(payload), len(payload), payload
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    refers_to = int(fields["WARC-Refers-To"][len(_ID) + 1 : -1])
    return page_id, fields["WARC-Target-URI"], kind, refers_to, fields["WARC-Payload-Digest"][5:], length, None


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from an even spread of the records; empty if they are too few to build one."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(records: list[bytes], out) -> None:
    dictionary = build_dictionary(records)
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
    for record in records:
        out.write(compressor.compress(record))


def read_archive(source) -> Iterator[bytes]:
    """The records of an archive, one frame after another."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = source.read(size)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if size else None)
    frame, parts, data = decompressor.decompressobj(), [], source.read(1 << 20)
    while data:
        parts.append(frame.decompress(data))
        if frame.eof:
            yield b"".join(parts)
            data, parts = frame.unused_data, []
            frame = decompressor.decompressobj()
        else:
            data = b""
        data = data or source.read(1 << 20)


def plan_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to`` of each page.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest ``page_id`` is the response, and the others refer to it.  A null
    html is an empty payload.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    marked = pages.select("page_id", "url", payload.alias("payload"))
    digests = stage(
        marked.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha2("payload", 256).alias("sha")),
        "payload-digests",
    )
    repeated = digests.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
    repeated = stage(repeated.where("pages > 1").drop("pages"), "repeated-payloads")
    revisits = digests.join(repeated, "sha").where("page_id != refers_to").select("page_id", "refers_to")
    return marked.join(revisits, "page_id", "left")


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Archives of all ``records`` under ``folder``; returns their paths and record counts.

    ``folder`` is a URI that executors can write to.  An attempt that fails
    leaves a file that no returned row names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        task = TaskContext.get()
        waiting, size, number = [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{task.partitionId():06d}-{task.taskAttemptId()}-{number}.warc.zst"
            with files.open_output_stream(posixpath.join(root, name), compression=None) as out:
                write_archive(waiting, out)
            return pa.RecordBatch.from_pydict({"archive": [name], "records": [len(waiting)]})

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                waiting.append(format_record(row["page_id"], row["url"], row["payload"], row["refers_to"], date))
                size += len(waiting[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    waiting, size, number = [], 0, number + 1
        if waiting:
            yield close()

    ordered = records.select("page_id", "url", "payload", "refers_to")
    return stage(ordered.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the named archives; a revisit has no payload of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        names = _RECORDS.replace(",", "").split()[::2]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with files.open_input_stream(posixpath.join(root, name), compression=None) as source:
                    for record in read_archive(source):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)

    tasks = max(1, min(archives.count(), 10_000))
    return archives.select("archive").repartition(tasks).mapInArrow(read, _RECORDS)
