"""ARC archives of both versions become WARC records with the same payloads; repeated payloads become revisits."""

from __future__ import annotations

import gzip
import hashlib
import re

import pytest

from lakeloader.llm.arc import arc_records, convert_archives, read_warc, warc_date, warc_records

FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def archive(version, pages, mime="text/html"):
    """A made-up archive of (url, key, payload); a NULL key leaves its header out."""
    block = f"{version} 0 Example\n{FIELDS.get(version, '')}\n".encode()
    parts = [f"filedesc://x.arc 0.0.0.0 20240301000000 text/plain {len(block)}\n".encode() + block]
    for url, key, payload in pages:
        name = f"X-Key: {key}\r\n" if key is not None else ""
        body = f"HTTP/1.1 200 OK\r\n{name}\r\n".encode() + payload
        more = " 200 - - 0 x.arc" if version == 2 else ""
        parts.append(f"{url} 192.0.2.7 20240302112233 {mime}{more} {len(body)}\n".encode() + body + b"\n")
    return b"".join(parts)


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("packed", [False, True])
def test_records_are_read_by_their_declared_length(version, packed):
    tricky = b"line\n\nhttp://no.record 1.2.3.4 2024 text/html 3\nabc\r\n\r\n"
    content = archive(version, [("http://a/", 1, tricky), ("http://b/", 2, b"")])
    found = list(arc_records(gzip.compress(content) if packed else content))
    assert [fields["url"] for _, fields, _ in found] == ["http://a/", "http://b/"]
    assert found[0][2].endswith(b"\r\n\r\n" + tricky)


@pytest.mark.parametrize("version", [1, 2, 3])
def test_fields_may_hold_spaces(version):
    content = archive(version, [("http://a/my page 7", 1, b"abc"), ("http://b/", 2, b"")], mime="text/html; charset=utf-8")
    found = [fields for _, fields, _ in arc_records(content)]
    assert [(f["url"], f["ip"], f["date"], f["mime"]) for f in found] == [
        (url, "192.0.2.7", "20240302112233", "text/html; charset=utf-8") for url in ("http://a/my page 7", "http://b/")
    ]


def test_damaged_archives_give_what_can_be_read(spark, tmp_path):
    noise = "".join(chr(33 + i * i % 89) for i in range(5000)).encode()
    whole = archive(1, [("http://a/", 1, b"abc"), ("http://b/", 2, noise)])
    assert [len(body) for _, _, body in arc_records(whole[:-100])] == [len(body) - cut for (_, _, body), cut in zip(arc_records(whole), (0, 99))]
    packed = gzip.compress(whole)
    cut_short = list(arc_records(packed[:-20]))
    assert len(cut_short) == 2 and cut_short[0][2].endswith(b"abc") and noise.startswith(cut_short[1][2].partition(b"\r\n\r\n")[2])
    lost_header = whole.replace(b"http://a/ 192.0.2.7", b"")
    assert [fields["url"] for _, fields, _ in arc_records(lost_header)] == ["http://b/"]
    assert [list(arc_records(content)) for content in (b"", b"\n", b"no archive at all", b"\x1f\x8bno gzip")] == [[]] * 4

    convert_archives(spark.createDataFrame([("cut.arc", bytearray(whole[:-100]))], "path string, content binary"), str(tmp_path / "warc"), "X-Key")
    fields = [f for path in (tmp_path / "warc").glob("*.gz") for f, _ in warc_records(path.read_bytes())]
    assert {f["WARC-Target-URI"]: f.get("WARC-Truncated") for f in fields} == {"http://a/": None, "http://b/": "unspecified"}


def test_dates_without_a_time_or_out_of_range():
    assert [warc_date(d) for d in ("20240302", "20240302112233", "20249999999999")] == ["2024-03-02T00:00:00Z", "2024-03-02T11:22:33Z", "1970-01-01T00:00:00Z"]


def test_conversion_keeps_payloads_and_marks_repeats(spark, tmp_path):
    long, other, short = b"<p>" + b"long payload " * 20 + b"\r\n\r\n</p>", "é".encode() * 80, b"short"
    first = [("http://a/", 5, long), ("http://b/", 3, long), ("http://c/", 1, short), ("http://d/", None, b"")]
    second = [("http://e/", 4, long), ("http://f/", 2, short), ("http://g/", 9, other), ("http://g/", 9, other)]
    archives = spark.createDataFrame(
        [("one.arc", bytearray(archive(1, first))), ("two.arc.gz", bytearray(gzip.compress(archive(2, second))))], "path string, content binary"
    )
    convert_archives(archives, str(tmp_path / "warc"), "X-Key")
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    assert len(rows) == 8 and len({r["record_id"] for r in rows}) == 8
    for url, key, payload in first + second:
        same = [r for r in rows if (r["url"], r["key"]) == (url, key)]
        assert all((r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest()) for r in same)
    types = sorted((r["url"], r["record_type"], r["refers_to_key"]) for r in rows)
    assert types == [
        ("http://a/", "revisit", 3), ("http://b/", "response", None), ("http://c/", "response", None), ("http://d/", "response", None),
        ("http://e/", "revisit", 3), ("http://f/", "response", None), ("http://g/", "response", None), ("http://g/", "revisit", 9),
    ]
    assert all(r["date"] == "2024-03-02T11:22:33Z" for r in rows)
    ids = {r["record_id"] for r in rows if r["record_type"] == "response"}
    assert {r["refers_to_id"] for r in rows if r["record_type"] == "revisit"} <= ids
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("*.gz"))
    assert len(re.findall(rb"^WARC/1\.1\r$", raw, re.M)) == 8


def test_no_archives(spark, tmp_path):
    convert_archives(spark.createDataFrame([], "path string, content binary"), str(tmp_path / "warc"), "X-Key")
    assert not list((tmp_path / "warc").glob("*.gz")) or read_warc(spark, str(tmp_path / "warc")).count() == 0
