"""Convert legacy ARC crawl archives to WARC.

An ARC file opens with a block that names its version, which fixes the fields of every record's
header line; the last field declares the record's length. WARC records get what ARC lacks:
identifiers, ISO timestamps, record types and payload digests. Payloads that occur more than
once are stored once, by the record with the smallest capture number, and revisited by others.

Spark moves the bytes: archives are read as whole binary files and written by its text
writer, one record per row, with the blank lines that end a WARC record as line separator.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.store import written

ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD_END = "\r\n\r\n"
#: Name of the HTTP header in which the crawler numbered its captures.
CAPTURE_HEADER = "X-Capture-Number"


@dataclass
class ArcRecord:
    fields: dict[str, str]
    block: bytes

    @property
    def split(self) -> tuple[bytes, bytes]:
        """HTTP head, with its blank line, and payload; other content is all payload."""
        if not self.block.startswith(b"HTTP/"):
            return b"", self.block
        head, blank, payload = self.block.partition(b"\r\n\r\n")
        return head + blank, payload


def _opened(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def read_arc(content: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file, gzipped or plain, without its version block.

    Raises ``ValueError`` for an unknown version, a header line without the version's fields
    and a record that ends before its declared length.
    """
    stream = _opened(content)
    fields = ARC_FIELDS[1]
    first = True
    while line := stream.readline():
        if not (text := line.decode("utf-8", "surrogateescape").rstrip("\r\n")):
            continue  # blank line between records
        # A URL may hold blanks, later fields may not.
        parts = text.rsplit(" ", 4 if first else len(fields) - 1)
        if len(parts) != (5 if first else len(fields)) or not parts[-1].isdigit():
            raise ValueError(f"not an ARC header line: {text[:200]!r}")
        block = stream.read(int(parts[-1]))
        if len(block) < int(parts[-1]):
            raise ValueError(f"record ends after {len(block)} of {parts[-1]} bytes: {text[:200]!r}")
        if first:
            version = int(block.split(None, 1)[0]) if text.startswith("filedesc://") else 0
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version: {block[:40]!r}")
            fields, first = ARC_FIELDS[version], False
        else:
            yield ArcRecord(dict(zip(fields, parts)), block)


def http_header(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(.*?)[ \t]*\r?$", head)
    return found[1].decode("utf-8", "replace") if found else None


def warc_date(arc_date: str) -> str:
    """``YYYYMMDDhhmmss`` as an ISO 8601 time; missing digits are the earliest possible."""
    d = arc_date + "00000101000000"[len(arc_date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def record_id(path: str, number: int) -> str:
    """Identifier of the record that is ``number``-th in its ARC file; the same on every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rsplit("/", 1)[-1]}#{number}')}>"


def _warc(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogateescape") + b"\r\n\r\n" + block


def warc_record(record: ArcRecord, own_id: str, refers_to: str | None) -> bytes:
    """The WARC record equivalent to an ARC record; a revisit if it refers to another."""
    head, payload = record.split
    http = bool(head)
    kind = "revisit" if refers_to else "response" if http or record.fields["url"].startswith("dns:") else "resource"
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", own_id),
        ("WARC-Date", warc_date(record.fields["date"])),
        ("WARC-Target-URI", record.fields["url"]),
        ("WARC-IP-Address", record.fields["ip"]),
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("X-Payload-Length", str(len(payload))),
        ("Content-Type", "application/http; msgtype=response" if http else record.fields["content_type"]),
    ]
    if refers_to:
        headers.append(("WARC-Refers-To", refers_to))
        headers.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    return _warc(headers, head if refers_to else record.block)


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a WARC file, gzipped or plain."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def catalogue(spark: SparkSession, arc_path: str) -> DataFrame:
    """One row per ARC record: ``path, number, capture, payload_bytes, payload_digest``."""
    schema = pa.schema(
        [("path", pa.string()), ("number", pa.int32()), ("capture", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for number, record in enumerate(read_arc(content.as_py())):
                    head, payload = record.split
                    capture = http_header(head, CAPTURE_HEADER)
                    rows.append((path, number, int(capture) if capture else None, len(payload), hashlib.sha256(payload).hexdigest()))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    return _files(spark, arc_path).mapInArrow(
        listed, "path string, number int, capture long, payload_bytes long, payload_digest string"
    )


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, min_revisit_bytes: int = 100) -> None:
    """Write the ARC files under ``arc_path`` as gzipped WARC files to the new folder ``warc_path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest capture number (then file and place) keeps the payload; the others become
    revisits of it. Shorter payloads, empty ones included, are stored each time. A folder
    without records gives WARC files without records other than their ``warcinfo``.

    Which records are revisits is settled on digests alone. Archives are then read a second
    time and converted file by file, so payloads stay where they are read.
    """
    records = written(catalogue(spark, arc_path), "arc-catalogue")
    place = F.struct(F.coalesce("capture", F.lit(2**63 - 1)).alias("capture"), "path", "number")
    originals = written(
        records.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.min(place).alias("original"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("digest", F.col("original.path").alias("original_path"), F.col("original.number").alias("original_number")),
        "arc-originals",
    )
    itself = (F.col("path") == F.col("original_path")) & (F.col("number") == F.col("original_number"))
    revisits = written(
        records.join(originals, F.col("payload_digest") == F.col("digest"))
        .filter(~itself)
        .groupBy(F.col("path").alias("of_path"))
        .agg(F.collect_list(F.struct("number", "original_path", "original_number")).alias("revisits")),
        "arc-revisits",
    )

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, others in zip(*(batch.column(i) for i in range(3))):
                name, refers = path.as_py(), {}
                for other in others.as_py() or []:
                    refers[other["number"]] = record_id(other["original_path"], other["original_number"])
                info = f"software: ARC to WARC converter\r\nsource: {name.rsplit('/', 1)[-1]}\r\n".encode()
                headers = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_id(name, -1)), ("Content-Type", "application/warc-fields")]
                held, size = [_warc(headers, info)], 0
                for number, record in enumerate(read_arc(content.as_py())):
                    held.append(warc_record(record, record_id(name, number), refers.get(number)))
                    size += len(held[-1])
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                        held, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    files = _files(spark, arc_path).join(revisits, F.col("path") == F.col("of_path"), "left").select("path", "content", "revisits")
    lines = files.mapInArrow(converted, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_path)


def warc_captures(spark: SparkSession, warc_path: str) -> DataFrame:
    """One row per capture in the WARC files under ``warc_path``.

    ``capture``; ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex) of the full payload, which
    for a response are taken from the payload itself; ``record_type``; ``url``, ``date``; and
    ``refers_to``, the capture that a revisit refers to.
    """
    names = ("record_id", "capture", "payload_bytes", "payload_digest", "record_type", "url", "date", "refers_to_id")
    types = ("string", "long", "long", "string", "string", "string", "string", "string")
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in zip(names, types)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in read_warc(content.as_py()):
                    if headers["warc-type"] == "warcinfo":
                        continue
                    head, payload = ArcRecord({}, block).split
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if headers["warc-type"] == "revisit":
                        size, digest = int(headers["x-payload-length"]), headers["warc-payload-digest"].removeprefix("sha256:")
                    capture = http_header(head, CAPTURE_HEADER)
                    row = (headers["warc-record-id"], int(capture) if capture else None, size, digest, headers["warc-type"])
                    rows.append((*row, headers["warc-target-uri"], headers["warc-date"], headers.get("warc-refers-to")))
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

    files = _files(spark, warc_path).select("content")
    records = written(files.mapInArrow(read, ", ".join(map(" ".join, zip(names, types)))), "warc-captures")
    responses = records.select(F.col("record_id").alias("response_id"), F.col("capture").alias("refers_to"))
    return records.join(responses, F.col("refers_to_id") == F.col("response_id"), "left").select(*names[1:-1], "refers_to")
