"""Test ARC to WARC conversion. All captures are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from tests.comparison import assert_same_rows, rows
from tripstrata.llm.arc import ArcRecord, CorruptSegment, parse_arc
from tripstrata.llm.warc import convert_arc_to_warc, http_header, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
# A payload that resembles both ARC and WARC records and is not valid UTF-8.
ADVERSARIAL_PAYLOAD = b"\nhttp://a.example/ 0 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\0\xff\xfe\n"


def make_arc_file(version: int, *captures: tuple[str, str, bytes]) -> bytes:
    v2_fields = " 200 - - 123456789 old.arc" if version == 2 else ""
    file_header = (
        "filedesc://old.arc",
        "19960923142103",
        b"%d 0 Tests\nURL ...\n" % version,
    )
    return b"".join(
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in (file_header, *captures)
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_arc_bytes(content: bytes) -> list:
    return list(parse_arc(io.BytesIO(content)))


@pytest.mark.parametrize("version", [1, 2])
def test_declared_lengths_determine_record_boundaries(version):
    content = make_arc_file(
        version, ("http://a.example/x y", "199701020304", ADVERSARIAL_PAYLOAD)
    )
    offset = content.index(b"http://a.example/x")
    captured_at = datetime(1997, 1, 2, 3, 4)
    expected = ArcRecord(
        offset,
        "http://a.example/x y",
        "192.0.2.7",
        captured_at,
        "text/html",
        ADVERSARIAL_PAYLOAD,
    )
    assert parse_arc_bytes(content)[1:] == [expected]


def test_parses_concatenated_files_with_mixed_versions():
    capture = ("http://a.example/", "19970102030405", b"")
    records = parse_arc_bytes(
        make_arc_file(2, capture)
        + make_arc_file(1, capture)
        + make_arc_file(2, capture)
    )
    assert [record.content_type for record in records] == [
        "text/plain",
        "text/html",
    ] * 3


def test_parser_reports_corrupt_segments_and_continues():
    valid_arc = make_arc_file(1, ("http://a.example/", "19970102030405", b"abc"))
    bad_date = b"http://a.example/ 0 19971302030405 text/html 4\nlost\n"
    records = parse_arc_bytes(valid_arc + bad_date + valid_arc[:-2])
    assert [type(record) for record in records] == [
        ArcRecord,
        ArcRecord,
        CorruptSegment,
        ArcRecord,
        CorruptSegment,
    ]
    assert (
        records[2].offset == len(valid_arc)
        and records[4].reason == "2 bytes where 3 are declared"
    )


def test_conversion_is_lossless_and_deduplicates_payloads(spark, tmp_path):
    source = tmp_path / "arc"
    target = tmp_path / "warc"
    large_payload = b"0123456789" * 1_800_000
    (source / "more").mkdir(parents=True)
    (source / "a.arc").write_bytes(
        make_arc_file(
            1,
            (
                "http://late.example/",
                "20020101000000",
                HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            ),
            ("http://tiny.example/1", "20020101000000", HTTP_HEADER),
            ("dns:late.example", "20020101000000", ADVERSARIAL_PAYLOAD),
        )
    )
    v2_arc = make_arc_file(
        2,
        (
            "http://early.example/a b",
            "20010101000000",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        ),
        ("http://tiny.example/2", "20010101000000", HTTP_HEADER),
        ("http://huge.example/", "20010101000000", HTTP_HEADER + large_payload),
    )
    (source / "more" / "b.arc.gz").write_bytes(gzip.compress(v2_arc, 1))
    (source / "cut.arc.gz").write_bytes(gzip.compress(v2_arc, 1)[:12])
    (source / "notes.txt").write_text("not an archive")

    corrupt_df = convert_arc_to_warc(
        spark, str(source), str(target), min_revisit_bytes=1
    )
    assert [(file.split("/")[-1], offset) for file, offset, _ in rows(corrupt_df)] == [
        ("cut.arc.gz", 0)
    ]
    records = read_warc(spark, str(target)).withColumn("server", http_header("SERVER"))
    records_by_url = {row.url: row for row in records.collect()}
    assert records_by_url.pop(None).record_type == "warcinfo"
    assert {
        url: (r.record_type, r.payload, r.payload_digest)
        for url, r in records_by_url.items()
    } == {
        "http://early.example/a%20b": (
            "response",
            ADVERSARIAL_PAYLOAD,
            digest(ADVERSARIAL_PAYLOAD),
        ),
        "http://late.example/": ("revisit", b"", digest(ADVERSARIAL_PAYLOAD)),
        "http://tiny.example/1": ("response", b"", digest(b"")),
        "http://tiny.example/2": ("response", b"", digest(b"")),
        "http://huge.example/": ("response", large_payload, digest(large_payload)),
        "dns:late.example": (
            "resource",
            ADVERSARIAL_PAYLOAD,
            digest(ADVERSARIAL_PAYLOAD),
        ),
    }
    revisit = records_by_url["http://late.example/"]
    assert revisit.refers_to == records_by_url["http://early.example/a%20b"].record_id
    assert (revisit.date, revisit.server) == ("2002-01-01T00:00:00Z", "made-up")
    assert len({row.record_id for row in records_by_url.values()}) == len(
        records_by_url
    )

    contents = [
        path.read_bytes() for path in target.glob("*.warc.gz") if path.stat().st_size
    ]
    assert (
        sum(gzip.decompress(content).count(b"WARC-Record-ID") for content in contents)
        == 8
    )
    first_member = zlib.decompressobj(wbits=31).decompress(contents[0])
    assert (
        first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"WARC-Type") == 1
    )


def test_heavily_duplicated_payload_yields_one_response_record(spark, tmp_path):
    captures = [
        (f"http://a.example/{n:03}", "20010101000000", HTTP_HEADER)
        for n in range(300, 0, -1)
    ]
    (tmp_path / "a.arc").write_bytes(make_arc_file(1, *captures, captures[-1]))
    convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "warc"), precedence="url")
    records = read_warc(spark, str(tmp_path / "warc"))
    assert rows(records.filter("record_type = 'response'"), "url") == [
        ("http://a.example/001",)
    ]
    assert records.filter("record_type = 'revisit'").count() == 300


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    members = [
        gzip.compress(
            make_arc_file(
                2, (f"http://a.example/{n}", "20010101000000", HTTP_HEADER + b"%d" % n)
            )
        )
        for n in range(8)
    ]
    members[1] = members[1][:10] + b"\xff" * 20 + members[1][30:]
    members[3] = members[3][:-8] + b"\0\0\0\0" + members[3][-4:]
    members[5] = members[5][:20]
    members[7] = members[7][:20]
    (tmp_path / "a.arc.gz").write_bytes(b"".join(members))
    corrupt_df = convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "warc"))
    responses = read_warc(spark, str(tmp_path / "warc")).filter(
        "record_type = 'response'"
    )
    expected = [(f"http://a.example/{n}", b"%d" % n) for n in (0, 2, 4, 6)]
    assert sorted(rows(responses, "url", "payload")) == expected
    assert corrupt_df.count() == 4


def test_empty_source_directory_yields_no_records(spark, tmp_path):
    assert convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "warc")).isEmpty()
    assert_same_rows(read_warc(spark, str(tmp_path / "warc")), [])


def test_read_fails_on_digest_mismatch(spark, tmp_path):
    headers = f"WARC/1.0\r\nWARC-Block-Digest:\r\n sha1:{digest(b'abc')}\r\nContent-Length: 3\r\n"
    (tmp_path / "a.warc").write_bytes(headers.encode() + b"\r\nabd\r\n\r\n")
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()
