"""Conversion of legacy ARC web archives to WARC, and reading of both.

An ARC file opens with a block that names its version; the version says which fields stand in the line before
each record, and the last field is the record's length.  Everything WARC asks for beyond that is derived: record
types from what the record holds, identifiers from its place in its archive, timestamps from the 14 digits of
the ARC date, and SHA-1 digests from the payload.  Records whose payload another record holds too can become revisits.

Files are read whole through Spark (``binaryFile``), so archives should stay at the customary size of some
hundred megabytes; they may be gzipped, in one member or one for each record.
"""

from __future__ import annotations

import gzip
import io
import re
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Fields of the line before each record, by the version of the format.
ARC_FIELDS = {1: ("uri", "ip", "date", "mime", "length"),
              2: ("uri", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length")}
ARC_SCHEMA = ("archive string, offset long, uri string, ip string, date string, mime string, http_head string, "
              "payload_bytes long, payload_digest string, truncated boolean, block binary, payload_at int")
WARC_SCHEMA = ("archive string, offset long, type string, record_id string, uri string, date string, refers_to string, http_head string, "
               "payload_bytes long, payload_digest string, intact boolean")
#: Parsed records are handed to Spark in batches of some so many bytes.
BATCH_BYTES = 16_000_000
_HEAD_END = re.compile(rb"\r?\n\r?\n")


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The archives in ``folder``, for ``read_arc`` and ``read_warc``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _payload_at(block: bytes) -> int:
    """Where the payload of an HTTP response begins; 0 for anything else."""
    end = _HEAD_END.search(block) if block.startswith(b"HTTP/") else None
    return end.end() if end else 0


def _open(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _read(source: io.BufferedIOBase, size: int) -> bytes:
    """Up to ``size`` bytes; fewer where a file was cut off."""
    parts = []
    while size > 0:
        try:
            part = source.read(min(size, 1 << 20))
        except (EOFError, gzip.BadGzipFile):
            break
        if not part:
            break
        parts.append(part)
        size -= len(part)
    return b"".join(parts)


def _line(source: io.BufferedIOBase) -> bytes:
    try:
        return source.readline()
    except (EOFError, gzip.BadGzipFile):
        return b""


def arc_header(line: bytes, version: int) -> dict[str, str] | None:
    """The fields of a record's line; None if it is none.  An address may hold blanks, the other fields cannot."""
    names = ARC_FIELDS[version]
    values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
    return dict(zip(names, values, strict=True)) if len(values) == len(names) and values[-1].isdecimal() else None


def parse_arc(archive: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file; lines that are no record's are passed over."""
    source, version, opened = _open(content), 1, "19700101000000"
    while True:
        at = source.tell()
        line = _line(source)
        if not line:
            return
        describes = line.startswith(b"filedesc://") and line.split()[-1].isdigit()
        if describes:
            block = _read(source, length := int(line.split()[-1]))
            named = block[:1]  # the block's first line begins with the version
            version = int(named) if named in (b"1", b"2") else version
        fields = arc_header(line, version)
        if fields is None:
            continue
        if not describes:
            block = _read(source, length := int(fields["length"]))
        date = fields["date"] if re.fullmatch(r"\d{12}(\d\d)?", fields["date"]) else opened
        if describes:
            opened = date
        begin = _payload_at(block)
        yield (archive, at, fields["uri"], fields["ip"], date.ljust(14, "0"), fields["mime"], block[:begin].decode("latin-1"),
               len(block) - begin, payload_digest(block[begin:]), len(block) < length, block, begin)


def parse_warc(archive: str, content: bytes) -> Iterator[tuple]:
    """The records of one WARC file.  Revisits have the digest they name and no size of their own."""
    source = _open(content)
    while True:
        at = source.tell()
        line = _line(source)
        if not line:
            return
        if not line.startswith(b"WARC/"):
            continue
        named: dict[str, str] = {}
        while (line := _line(source)).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.strip().lower()] = value.strip()
        block = _read(source, length := int(named.get("content-length", 0)))
        begin = _payload_at(block)
        stated = named.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = named.get("warc-type") == "revisit"
        found = stated if revisit else payload_digest(block[begin:])
        yield (archive, at, named.get("warc-type"), named.get("warc-record-id"), named.get("warc-target-uri"), named.get("warc-date"),
               named.get("warc-refers-to"), block[:begin].decode("latin-1"), None if revisit else len(block) - begin, found,
               len(block) == length and found == stated)


def _records(files: DataFrame, parse: Callable[[str, bytes], Iterator[tuple]], schema: str, leave_out: tuple[str, ...] = ()) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]
    keep = [i for i, name in enumerate(names) if name not in leave_out]
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    arrow = pa.schema([(names[i], kinds[schema.split(", ")[i].split()[1]]) for i in keep])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                for row in parse(path.as_py(), content.as_py()):
                    rows.append([row[i] for i in keep])
                    size += 200 + sum(len(v) for v in rows[-1] if isinstance(v, bytes))
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)

    return files.mapInArrow(run, ", ".join(schema.split(", ")[i] for i in keep))


def read_arc(files: DataFrame, blocks: bool = True) -> DataFrame:
    """One row per ARC record, with the HTTP header as text and, unless ``blocks`` is false, the record's bytes.

    Empty and cut off files give the records they hold, the last with ``truncated`` set.  Dates that are none take
    that of the file.
    """
    return _records(files, parse_arc, ARC_SCHEMA, () if blocks else ("block", "payload_at"))


def read_warc(files: DataFrame) -> DataFrame:
    """One row per WARC record; ``intact`` tells whether its length and payload digest are as stated."""
    return _records(files, parse_warc, WARC_SCHEMA)


def _identified(records: DataFrame) -> DataFrame:
    """Add what WARC wants: ``type``, ``record_id`` (the same on every run) and ``warc_date``."""
    place = F.sha1(F.concat_ws(" ", F.substring_index("archive", "/", -1), "offset", "uri", "date").cast("binary"))
    parts = [F.substring(place, 1, 8), F.substring(place, 9, 4), F.concat(F.lit("5"), F.substring(place, 14, 3)),
             F.concat(F.lit("8"), F.substring(place, 18, 3)), F.substring(place, 21, 12)]
    kind = (F.when(F.col("uri").startswith("filedesc://"), "warcinfo").when(F.col("http_head") != "", "response").otherwise("resource"))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    return records.withColumns({"type": kind, "warc_date": date, "record_id": F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))})


def convert(files: DataFrame, folder: str, order: Column, least_bytes: int = 0) -> None:
    """Write the records of the ARC ``files`` as gzipped WARC files below ``folder``.

    Of responses with equal payloads of ``least_bytes`` bytes or more, the one that comes last in ``order`` (a
    column over ``read_arc``'s, ties by record id) keeps its payload; the others become revisits that refer to it.
    Empty payloads equal each other.  No files give no records.
    """
    def marked(blocks: bool) -> DataFrame:
        return _identified(read_arc(files, blocks))

    # Decided on a table without payloads; the archives are then read once more to copy them.
    index = materialize(marked(blocks=False).where("type = 'response'").where(F.col("payload_bytes") >= least_bytes)
                        .select("payload_digest", "payload_bytes", "record_id", "uri", "warc_date", order.alias("rank")))
    last = F.max(F.struct("rank", "record_id", "uri", "warc_date")).alias("kept")
    kept = materialize(index.groupBy("payload_digest").agg(last, F.count("*").alias("copies")).where("copies > 1").select("payload_digest", "kept"))
    records = marked(blocks=True).join(kept.withColumnRenamed("payload_digest", "same"),
                                       (F.col("payload_digest") == F.col("same")) & (F.col("type") == "response"), "left")
    again = F.col("kept.record_id").isNotNull() & (F.col("kept.record_id") != F.col("record_id"))
    records = records.withColumn("again", again).withColumn(
        "body", F.when(F.col("again"), F.substring("block", F.lit(1), F.col("payload_at"))).otherwise(F.col("block")))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    def revisit(value: Column) -> Column:
        return F.when(F.col("again"), value)

    content = (F.when(F.col("type") == "response", "application/http; msgtype=response").when(F.col("mime").rlike(r"^[^\s/]+/[^\s]+$"), F.col("mime"))
               .otherwise("application/octet-stream"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), line("WARC-Type", F.when(F.col("again"), "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("warc_date")),
        F.when(F.col("type") != "warcinfo", line("WARC-Target-URI", F.col("uri"))),
        F.when(F.col("ip").rlike(r"^[0-9a-fA-F.:]{7,}$"), line("WARC-IP-Address", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified")),
        revisit(F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        revisit(line("WARC-Refers-To", F.col("kept.record_id"))), revisit(line("WARC-Refers-To-Target-URI", F.col("kept.uri"))),
        revisit(line("WARC-Refers-To-Date", F.col("kept.warc_date"))),
        line("Content-Type", content), line("Content-Length", F.octet_length("body").cast("string")), F.lit("\r\n"))
    # Spark's text files take any bytes and end each row with a line feed: the last byte of a WARC record.
    record = F.concat(head.cast("binary"), F.col("body"), F.lit("\r\n\r").cast("binary"))
    records.select(record.cast("string").alias("value")).write.text(folder, compression="gzip")
