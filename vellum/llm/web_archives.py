"""Legacy ARC archives converted to WARC, and reading WARC archives.

An ARC file opens with a block that names its version and the fields of its record
lines: five in version 1, ten in version 2.  Each record is such a line, whose last
field declares the length of what follows.  A WARC record needs more, and gets it from
these fields: an identifier made from the record's file and place, so that a task run
again writes the same one, an ISO date, a type, and the SHA-1 digest of the payload.

Of captures with equal payloads one is written in full, and the others refer to it.
Archives are read whole, one file after another in a task, and files may be gzipped,
also record by record.

What cannot be read is kept: from a line that is no record line on, the rest of a file
becomes one ``resource`` record.  A record cut off by the end of its file is marked as
truncated, and an unreadable date gives way to that of the file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.staging import Staging
from vellum.operators.enrich import broadcast_if_small

BATCH_BYTES = 4 << 20
BROADCAST_ROWS = 200_000
FIELDS = {  # the record lines of each ARC version
    b"1": [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Archive-length"],
    b"2": [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Result-code", b"Checksum", b"Location", b"Offset", b"Filename", b"Archive-length"],
}
RECORD = "record_id string, type string, uri string, ip string, date string, content_type string, truncated boolean, key long, head binary, payload binary, payload_bytes long, payload_digest string"
_NAMES = [field.split()[0] for field in RECORD.split(", ")]
_TYPES = [{"string": pa.string(), "boolean": pa.bool_(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in RECORD.split(", ")]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(digits: bytes) -> str | None:
    """The date of an ARC line, of 4 to 14 digits, as WARC writes it."""
    text = digits.decode("latin-1")
    if not re.fullmatch("[0-9]{4,14}", text):
        return None
    text += "00000101000000"[len(text) :]
    try:
        return datetime.strptime(text, "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return None


def _stream(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_lines(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[bytes, bytes] | None, bytes]]:
    """Place, fields and content of each record; fields are None for a rest that holds no record line."""
    names, at = FIELDS[b"1"], 0
    while line := stream.readline():
        begin, at = at, at + len(line)
        if not line.strip():
            continue
        length = line.split()[-1]
        content = stream.read(int(length)) if length.isdigit() else None
        if begin == 0 and content is not None and line.startswith(b"filedesc:"):
            about = content.split(b"\n")
            names = about[1].split() if len(about) > 1 and about[1].startswith(b"URL ") else FIELDS.get(about[0][:1], names)
        values = line.strip().rsplit(b" ", len(names) - 1)
        if content is None or len(values) < len(names):
            yield begin, None, line + (content or b"") + stream.read()
            return
        at += len(content)
        yield begin, dict(zip(names, values, strict=True)), content


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers with the empty line that ends them, and the payload."""
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[: end.end()], content[end.end() :]) if end else (content, b"")


def http_number(head: bytes, name: str | None) -> int | None:
    found = name and re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(-?[0-9]{1,18})[ \t]*\r?$", head)
    return int(found[1]) if found else None


def arc_records(path: str, content: bytes, key_header: str | None) -> Iterator[tuple]:
    """The records of one ARC file as WARC describes them, in the order of ``RECORD``."""
    of_file = None
    for place, fields, content in arc_lines(_stream(content)):
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{place}')}>"
        if fields is None:
            yield name, "resource", f"{path}#{place}", None, of_file or "1970-01-01T00:00:00Z", "application/octet-stream", False, None, b"", content, len(content), payload_digest(content)
            return
        uri, ip, kind = (fields[x].decode("utf-8", "replace") for x in (b"URL", b"IP-address", b"Content-type"))
        date = iso_date(fields[b"Archive-date"]) or of_file or "1970-01-01T00:00:00Z"
        cut = len(content) < int(fields[b"Archive-length"])
        head = b""
        if place == 0 and uri.startswith("filedesc:"):
            of_file, version = date, content[:1].decode("latin-1")
            content, kind, record = f"format: WARC File Format 1.0\r\ndescription: converted from ARC version {version}\r\n".encode(), "application/warc-fields", "warcinfo"
        elif content.startswith(b"HTTP/"):
            (head, content), kind, record = split_http(content), "application/http; msgtype=response", "response"
        else:
            record = "resource"
        yield name, record, uri, ip, date, kind, cut, http_number(head, key_header), head, content, len(content), payload_digest(content)


def warc_records(path: str, content: bytes, key_header: str | None) -> Iterator[tuple]:
    """The records of one WARC file in the order of ``RECORD``, then the record each refers to."""
    stream = _stream(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()) != b"":
            field, _, value = line.decode("utf-8", "replace").partition(":")
            fields[field.lower()] = value.strip()
        content = stream.read(int(fields["content-length"]))
        record, kind = fields.get("warc-type"), fields.get("content-type", "")
        head, payload = split_http(content) if kind.startswith("application/http") else (b"", content)
        stated = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        whole = record != "revisit"
        yield (
            *(fields.get(x) for x in ("warc-record-id", "warc-type", "warc-target-uri", "warc-ip-address", "warc-date")),
            *(kind, "warc-truncated" in fields, http_number(head, key_header), head),
            *((payload, len(payload), payload_digest(payload)) if whole else (None, None, stated)),
            fields.get("warc-refers-to"),
        )


def _read(spark: SparkSession, path: str, records, names: list[str], types: list[pa.DataType], schema: str, key_header: str | None, payloads: bool) -> DataFrame:
    bodies = [names.index("head"), names.index("payload")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for file, content in zip(*batch.columns, strict=True):
                for row in records(file.as_py(), content.as_py(), key_header):
                    if payloads:
                        size += len(row[bodies[0]]) + len(row[bodies[1]] or b"")
                    else:
                        row = [None if k in bodies else x for k, x in enumerate(row)]
                    rows.append(row)
                    if size > BATCH_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str, key_header: str | None = None, payloads: bool = True) -> DataFrame:
    """The records of the ARC files under ``path``, with the columns of ``RECORD``.

    ``key`` is the whole number in the HTTP header ``key_header``, null without one.
    Without ``payloads``, ``head`` and ``payload`` are null, for reads that need only the rest.
    """
    return _read(spark, path, arc_records, _NAMES, _TYPES, RECORD, key_header, payloads)


def read_warc(spark: SparkSession, path: str, key_header: str | None = None, payloads: bool = True) -> DataFrame:
    """The records of the WARC files under ``path``: as :func:`read_arc`, and ``refers_to``.

    Digests and lengths are those of the payloads as read.  Records of type ``revisit``
    have no payload of their own; theirs is the digest they state.
    """
    return _read(spark, path, warc_records, [*_NAMES, "refers_to"], [*_TYPES, pa.string()], f"{RECORD}, refers_to string", key_header, payloads)


def first_captures(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """For each payload captured more than once, its digest and the capture to keep.

    That is the one with the smallest ``key``, then the earliest, then by identifier;
    captures without a key come last.  Payloads below ``least_bytes`` are left out.
    """
    order = F.struct(F.col("key").isNull().alias("none"), "key", "date", "record_id", "uri")
    same = records.where(F.col("type") == "response").where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
    kept = same.agg(F.min(order).alias("first"), F.count("type").alias("n")).where("n > 1")
    return kept.select("payload_digest", "payload_bytes", F.col("first.record_id").alias("first_id"), F.col("first.uri").alias("first_uri"), F.col("first.date").alias("first_date"))


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records``, which may name a first capture each, as gzipped WARC files."""
    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id"))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        _line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.col("type"))),
        _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("uri"))),
        _line("WARC-IP-Address", F.when(F.col("type") == "response", F.col("ip"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Truncated", F.when(F.col("truncated"), F.lit("unspecified"))),
        F.when(again, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n"),
            _line("WARC-Refers-To", F.col("first_id")),
            _line("WARC-Refers-To-Target-URI", F.col("first_uri")),
            _line("WARC-Refers-To-Date", F.col("first_date")),
        )).otherwise(""),
        _line("Content-Type", F.col("content_type")),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The writer of text files stores a string's bytes as they are, and ends each record with two line ends as WARC asks.
    whole = F.concat(header.cast("binary"), block).cast("string").alias("value")
    records.select(whole).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, key_header: str | None = None, least_bytes: int = 0) -> None:
    """Write the ARC files under ``arc_path`` as WARC files under ``warc_path``, a new folder.

    Archives are read twice, first without what they hold: only a table of the payloads that
    occur more than once meets the records, and is sent to them while it is small.
    """
    stages = Staging(spark, "captures")
    firsts = stages.save(first_captures(read_arc(spark, arc_path, key_header, payloads=False), least_bytes))
    records = read_arc(spark, arc_path, key_header).join(broadcast_if_small(firsts, BROADCAST_ROWS), ["payload_digest", "payload_bytes"], "left")
    write_warc(records, warc_path)
    stages.drop(firsts)
