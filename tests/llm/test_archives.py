"""ARC files of both versions converted to WARC and read back."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from tidemark.llm import archives

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version, records, each=False):
    """An ARC file; ``records`` are (address, date, block)."""
    middle = b" " if version == 1 else b" 200 - - 0 made-up.arc "
    about = b"%d 0 made up for the test\n%s\n" % (version, " ".join(archives.ARC_FIELDS[version]).encode())
    parts = [b"filedesc://made-up.arc 0.0.0.0 20010203040506 text/plain%s%d\n" % (middle, len(about)) + about + b"\n"]
    parts += [b"%s 127.0.0.1 %s text/html%s%d\n" % (a, d, middle, len(b)) + b + b"\n" for a, d, b in records]
    return b"".join(map(gzip.compress, parts)) if each else b"".join(parts)


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


@pytest.fixture()
def files(tmp_path):
    folder = tmp_path / "arc"
    folder.mkdir()
    (folder / "one.arc").write_bytes(arc(1, [(b"http://a.org/x y", b"20010101000001", HTTP + b"same"), (b"http://a.org/2", b"20010101000002", HTTP),
                                             (b"dns:a.org", b"20010101000003", b"a.org 127.0.0.1")]))
    (folder / "two.arc.gz").write_bytes(arc(2, [(b"http://b.org/", b"200201010000", HTTP + b"same"), (b"http://b.org/2", b"unknown", HTTP + b"\xff\x00\n\r\n\r\n"),
                                                (b"http://b.org/3", b"20020101000009", HTTP)], each=True))
    cut = arc(1, [(b"http://c.org/", b"20030101000000", HTTP + b"0123456789")])
    (folder / "cut.arc").write_bytes(b"not a record\n" + cut[:-6])
    (folder / "empty.arc").write_bytes(b"")
    return str(folder)


def test_records_of_both_versions(spark, files):
    got = {r.uri: r for r in archives.read_arc(archives.read_files(spark, files)).collect() if not r.uri.startswith("filedesc")}
    assert set(got) == {"http://a.org/x y", "http://a.org/2", "dns:a.org", "http://b.org/", "http://b.org/2", "http://b.org/3", "http://c.org/"}
    assert got["http://b.org/2"].date == "20010203040506" and got["http://b.org/"].date == "20020101000000"
    assert bytes(got["http://b.org/2"].block) == HTTP + b"\xff\x00\n\r\n\r\n" and got["http://b.org/2"].payload_bytes == 7
    assert [u for u, r in got.items() if r.truncated] == ["http://c.org/"] and got["http://c.org/"].payload_bytes == 5


@pytest.mark.parametrize("least", [0, 4, 5])
def test_converted_records_read_back(spark, files, tmp_path, least):
    archives.convert(archives.read_files(spark, files), str(tmp_path / "warc"), F.col("date"), least)
    rows = archives.read_warc(archives.read_files(spark, str(tmp_path / "warc"), "*.gz")).collect()
    got = {r.uri: r for r in rows if r.type != "warcinfo"}
    assert len(rows) == 7 + 3 and all(r.intact for r in rows) and len({r.record_id for r in rows}) == 10
    assert got["dns:a.org"].type == "resource" and got["http://b.org/2"].payload_digest == digest(b"\xff\x00\n\r\n\r\n")
    assert got["http://a.org/2"].date == "2001-01-01T00:00:02Z"
    pairs = {"http://a.org/x y": ("http://b.org/", b"same"), "http://a.org/2": ("http://b.org/3", b"")}
    for earlier, (later, payload) in pairs.items():
        again = len(payload) >= least
        assert got[earlier].type == ("revisit" if again else "response") and got[later].type == "response"
        assert got[earlier].refers_to == (got[later].record_id if again else None)
        assert got[earlier].payload_digest == got[later].payload_digest == digest(payload)


def test_no_archives(spark, tmp_path):
    none = spark.createDataFrame([], "path string, content binary")
    archives.convert(none, str(tmp_path / "warc"), F.col("date"))
    assert archives.read_warc(none).count() == 0
