"""ARC files of both versions, whole and damaged, converted to WARC; their contents are made up for the test."""

import gzip

import pytest

from vellum.llm.web_archives import FIELDS, arc_records, convert_arc, iso_date, read_arc, read_warc

VERSION_1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
VERSION_2 = b"2 0 Test\n" + b" ".join(FIELDS[b"2"]) + b"\n"


def record(line: str, content: bytes) -> bytes:
    return f"{line} {len(content)}\n".encode() + content + b"\n"


def page(number: int | None, payload: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\n" + (f"X-Id: {number}\r\n".encode() if number is not None else b"") + b"\r\n" + payload


def archive(version: bytes, *records: bytes) -> bytes:
    return record("filedesc://a.arc 0.0.0.0 19970101 text/plain" + (" 200 - - 0 a.arc" if version == VERSION_2 else ""), version) + b"".join(records)


def test_record_lines_of_both_versions():
    one = archive(VERSION_1, record("http://a.org/with space 1.2.3.4 19970203040506 text/html", page(7, b"\n\nhi\r\n\r\n there")), b"\n", record("dns:a.org 1.2.3.4 1997 text/dns", b"a.org. 5 IN A 1.2.3.4"))
    two = archive(VERSION_2, record("http://a.org/ 1.2.3.4 19970203040506 text/html 200 abc - 512 a.arc", page(None, b"")))
    found = [r[1:10] + (r[10],) for r in arc_records("one", one, "x-id")][1:]
    assert found == [
        ("response", "http://a.org/with space", "1.2.3.4", "1997-02-03T04:05:06Z", "application/http; msgtype=response", False, 7, page(7, b""), b"\n\nhi\r\n\r\n there", 14),
        ("resource", "dns:a.org", "1.2.3.4", "1997-01-01T00:00:00Z", "text/dns", False, None, b"", b"a.org. 5 IN A 1.2.3.4", 21),
    ]
    info, response = arc_records("two", two, None)
    assert info[1] == "warcinfo" and b"ARC version 2" in info[9]
    assert response[1:3] == ("response", "http://a.org/") and response[9] == b""


def test_damaged_files_lose_nothing():
    cut = archive(VERSION_1, record("http://a.org/ 0.0.0.0 99999999 text/html", page(1, b"0123456789")))[:-5]
    *_, last = arc_records("cut", cut, None)
    assert (last[4], last[6], last[9]) == ("1997-01-01T00:00:00Z", True, b"012345")
    junk = archive(VERSION_1, b"no record line\nand more", b"\n")
    *_, last = arc_records("junk", junk, None)
    assert (last[1], last[9]) == ("resource", b"no record line\nand more\n")
    assert list(arc_records("empty", b"", None)) == []


@pytest.mark.parametrize("digits, date", [(b"1996", "1996-01-01T00:00:00Z"), (b"199612312359", "1996-12-31T23:59:00Z"), (b"19961331", None), (b"-", None)])
def test_dates(digits, date):
    assert iso_date(digits) == date


def test_equal_payloads_refer_to_the_first(spark, tmp_path):
    long = b"\xff\x00\r\n\r\nlong " * 100_000
    rows = [record("http://a.org/ 1.2.3.4 19970203040506 text/html", page(k, p)) for k, p in [(5, b"same"), (3, b"same"), (9, long), (None, b"same"), (4, b""), (6, b"")]]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(archive(VERSION_1, *rows[:3]))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, [archive(VERSION_1), *rows[3:]])))
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), "X-Id", least_bytes=1)
    found = read_warc(spark, str(tmp_path / "warc"), "X-Id").where("type <> 'warcinfo'").collect()
    ids = {r.key: r.record_id for r in found}
    assert {(r.key, r.type, r.refers_to) for r in found} == {
        (3, "response", None), (5, "revisit", ids[3]), (None, "revisit", ids[3]), (9, "response", None), (4, "response", None), (6, "response", None)
    }
    before = {r.record_id: r for r in read_arc(spark, str(tmp_path / "arc")).collect()}
    assert all(r.payload_digest == before[r.record_id].payload_digest for r in found)
    assert next(r.payload for r in found if r.key == 9) == long
