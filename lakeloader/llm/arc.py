"""Converting legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of its record
headers; each record is one header line and as many bytes as the line declares.
The WARC records made from them carry synthesised identifiers, timestamps, types
and payload digests. Records whose payload another record holds already become
revisits of it.

Damaged archives give what can be read. A record cut short is kept and marked
as truncated, and lines that are no record header are passed over up to the next
one. Nothing is read behind damaged compression, and a file that does not open with a version
block has no records. Versions other than 1 and 2 are read like version 1: what
stands between date and length counts as the content type.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.frames import stored

# Header fields by ARC version, in order.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"],
}
# The header fields up to the content type. Addresses and content types may hold spaces, so the date tells them apart.
HEADER_START = re.compile(r"(\S.*?)\s+(\S+)\s+([0-9]{8,17})\s+(\S.*)")
# WARC records must have a date; those whose date is no point in time get this one.
UNKNOWN_DATE = "1970-01-01T00:00:00"
# Payloads below this size are cheaper to repeat than to refer to.
LEAST_REVISIT_BYTES = 100
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000

RECORD_SCHEMA = (
    "archive string, position long, url string, ip string, date string, mime string, "
    "http string, key long, payload binary, payload_bytes long, digest string, truncated boolean"
)


class _Unpacked(io.RawIOBase):
    """Gzipped content as a stream that ends where the compression is damaged."""

    def __init__(self, content: bytes):
        self.source = gzip.GzipFile(fileobj=io.BytesIO(content))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self.source.read1(len(buffer))
        except (EOFError, OSError, zlib.error):
            return 0
        buffer[: len(data)] = data
        return len(data)


def header_fields(line: str, names: list[str]) -> dict[str, str] | None:
    """The fields of a record header, read from both ends of the line; None for any other line."""
    tail = len(names) - names.index("mime") - 1
    start, *last = line.rsplit(maxsplit=tail) or [""]
    found = HEADER_START.fullmatch(start)
    if not found or len(last) != tail or not re.fullmatch("[0-9]+", last[-1]):
        return None
    return dict(zip(names, [*found.groups(), *last]))


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and content of each record after the version block; plain or gzipped."""
    stream = io.BufferedReader(_Unpacked(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    first = stream.readline().split()
    if not first or not first[-1].isdigit():
        return
    version = stream.read(int(first[-1])).split(None, 1)[:1]
    names = ARC_FIELDS.get(version[0] if version else b"", ARC_FIELDS[b"1"])
    position = 0
    while line := stream.readline():
        if fields := header_fields(line.decode("utf-8", errors="replace"), names):
            yield position, fields, stream.read(int(fields["length"]))
            position += 1


def split_http(content: bytes) -> tuple[str, bytes]:
    """The HTTP header block and the payload; content that is no HTTP response is all payload."""
    if not content.startswith(b"HTTP/"):
        return "", content
    head, _, payload = content.partition(b"\r\n\r\n")
    return head.decode("latin-1"), payload


def header_value(head: str, name: str) -> str | None:
    found = re.search(rf"(?im)^{re.escape(name)}:[ \t]*(.*?)\r?$", head)
    return found[1] if found else None


def read_arc(archives: DataFrame, key_header: str) -> DataFrame:
    """One row per record of the archives (``path``, ``content``, as Spark's binaryFile reader gives them).

    ``key_header`` names the HTTP header that carries the collector's own integer
    key; it orders equal payloads. Records without it have a NULL key.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["archive", "position", "url", "ip", "date", "mime", "http", "key", "payload", "payload_bytes", "digest", "truncated"]
        schema = pa.schema(list(zip(names, [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()])))
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for position, fields, body in arc_records(content.as_py()):
                    http, payload = split_http(body)
                    key = header_value(http, key_header)
                    rows.append(
                        (path.as_py(), position, fields["url"], fields["ip"], fields["date"], fields["mime"], http,
                         int(key) if key else None, payload, len(payload), hashlib.sha256(payload).hexdigest(), len(body) < int(fields["length"]))
                    )
                    size += len(payload)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def record_id(archive: str, position: int) -> str:
    """The identifier of the WARC record made from one ARC record: the same on every conversion."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def warc_date(date: str) -> str:
    """An ARC date, which may leave out the time of day, as a WARC date."""
    try:
        return datetime.strptime(date[:14].ljust(14, "0"), "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return UNKNOWN_DATE + "Z"


def warc_record(row: dict) -> bytes:
    """One WARC record without its closing blank lines."""
    revisit = row["first_position"] is not None
    http = row["http"].encode("latin-1", errors="replace")
    content = http + RECORD_END.encode() if http else b""
    if not revisit:
        content += row["payload"]
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response' if http else 'resource'}",
        f"WARC-Record-ID: {record_id(row['archive'], row['position'])}",
        f"WARC-Date: {warc_date(row['date'])}",
        f"WARC-Target-URI: {row['url']}",
        f"WARC-IP-Address: {row['ip']}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        f"X-Payload-Length: {row['payload_bytes']}",
    ]
    if row["key"] is not None:
        fields.append(f"X-Collector-Key: {row['key']}")
    if row["truncated"]:
        fields.append("WARC-Truncated: unspecified")
    if revisit:
        fields += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(row['first_archive'], row['first_position'])}",
        ]
        if row["first_key"] is not None:
            fields.append(f"X-Refers-To-Key: {row['first_key']}")
    fields.append(f"Content-Type: {'application/http; msgtype=response' if http else row['mime']}")
    fields.append(f"Content-Length: {len(content)}")
    return "\r\n".join(fields).encode() + RECORD_END.encode() + content


def convert_archives(archives: DataFrame, target: str, key_header: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write every ARC record as a WARC record into gzipped files under ``target``.

    Of records with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest key (then archive and position; NULL keys last) stays a
    response and the others refer to it.
    """
    records = read_arc(archives, key_header)
    index = stored(records.select("archive", "position", "key", "payload_bytes", "digest"), "arc-index").where(F.col("payload_bytes") >= least_revisit_bytes)
    place = F.struct(F.col("key").isNull().alias("unknown"), "key", "archive", "position")
    first = stored(index.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first"), "arc-first")
    revisits = stored(
        index.join(first, "digest").where(place != F.col("first"))
        .select("archive", "position", F.col("first.key").alias("first_key"), F.col("first.archive").alias("first_archive"), F.col("first.position").alias("first_position")),
        "arc-revisits",
    )
    rows = records.join(revisits, ["archive", "position"], "left")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(warc_record, batch.to_pylist()), pa.binary())], ["record"])

    (
        rows.mapInArrow(render, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(target)
    )


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content block of each record of a gzipped WARC file."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", errors="replace").partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files: identifiers, type, url, time, keys, and the payload's size and SHA-256.

    Size and digest are taken from the payload itself where the record holds it, and from the header for revisits.
    """
    names = ["record_id", "record_type", "url", "date", "refers_to_id", "key", "refers_to_key", "payload_bytes", "payload_digest"]
    types = [*[pa.string()] * 5, *[pa.int64()] * 3, pa.string()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text) if text else None
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in warc_records(content.as_py()):
                    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] != "revisit":
                        payload = split_http(block)[1]
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append(
                        (fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"], fields.get("WARC-Refers-To"),
                         number(fields.get("X-Collector-Key")), number(fields.get("X-Refers-To-Key")), size, digest)
                    )
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = (
        "record_id string, record_type string, url string, date string, refers_to_id string, "
        "key long, refers_to_key long, payload_bytes long, payload_digest string"
    )
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, schema)
