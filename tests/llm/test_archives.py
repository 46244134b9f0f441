"""Tests for reading and converting ARC and WARC files. All captures and file corruption are synthetic."""

import gzip
import io
import zlib
from hashlib import sha256

import pytest
from pyspark.sql.functions import substring_index

from cupel.llm.archive_formats import (
    CorruptArchiveError,
    read_arc,
    read_warc,
    serialize_warc_record,
)
from cupel.llm.archives import convert_arc_files, read_warc_files
from tests.support import rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_records(version, *captures):
    v2_fields = " 200 5d41402a - 0 old.arc" * (version == 2)
    file_header = (
        "filedesc://old.arc",
        "19960923142103",
        f"{version} 0 Example\nURL IP-address\n\n".encode(),
    )
    return [
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
        for url, date, content in (file_header, *captures)
    ]


def write_archive(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        b"".join(map(gzip.compress, records) if path.suffix == ".gz" else records)
    )


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_uses_version_specific_fields_and_declared_lengths(version):
    header_like_payload = b"\nhttp://example.org/fake 192.0.2.1 19961104142103 text/html 3\n\xff\x00\r\n\r\n"
    captures = [
        ("http://example.org/a b", "19961104142103", HTTP_HEADER + header_like_payload),
        ("dns:example", "199611041421", b""),
    ]
    _, page, dns_record = read_arc(
        io.BytesIO(b"".join(make_arc_records(version, *captures)))
    )
    assert (page.url, page.address, page.date) == (
        "http://example.org/a%20b",
        "192.0.2.1",
        "1996-11-04T14:21:03Z",
    )
    assert (page.content_type, page.block.http_headers, page.block.payload) == (
        "text/html",
        HTTP_HEADER,
        header_like_payload,
    )
    assert (
        dns_record.date,
        dns_record.block.http_headers,
        dns_record.block.payload,
    ) == ("1996-11-04T14:21:00Z", b"", b"")


@pytest.mark.parametrize(
    "records",
    [
        make_arc_records(1, ("http://example.org/", "19961104142103", b"x"))[1:],
        [
            make_arc_records(2)[0],
            make_arc_records(1, ("http://example.org/", "19961104142103", b"x"))[1],
        ],
        make_arc_records(1, ("http://example.org/", "19961399142103", b"x")),
        [
            *make_arc_records(1),
            b"http://example.org/ 192.0.2.1 19961104142103 text/html 999999999999\nshort",
        ],
        [
            *make_arc_records(1),
            b"http://example.org/ 192.0.2.1 19961104142103 text/html -1\n",
        ],
        make_arc_records(3),
    ],
    ids=[
        "no description",
        "fields of another version",
        "date",
        "cut off",
        "length",
        "unknown version",
    ],
)
def test_read_arc_raises_on_corrupt_archive(records):
    with pytest.raises(CorruptArchiveError):
        list(read_arc(io.BytesIO(b"".join(records))))


def test_conversion_deduplicates_payloads_across_files_as_revisits(spark, tmp_path):
    def make_capture(name, day, payload):
        return (
            f"http://example.org/{name}",
            f"200101{day:02}000000",
            HTTP_HEADER + payload,
        )

    page = b"p" * 100
    short = b"s" * 99
    huge = bytes(range(256)) * 80_000
    v1_captures = [
        make_capture("late", 3, page),
        make_capture("short", 1, short),
        make_capture("empty", 1, b""),
        make_capture("huge", 1, huge),
    ]
    v2_captures = [
        make_capture("early", 2, page),
        make_capture("short", 2, short),
        *[make_capture("twice", 4, page)] * 2,
    ]
    write_archive(tmp_path / "old crawl/a.arc.gz", make_arc_records(1, *v1_captures))
    write_archive(
        tmp_path / "old crawl/more/a.arc",
        make_arc_records(
            2, *v2_captures, ("ftp://example.org/file", "20010101000000", page)
        ),
    )
    write_archive(tmp_path / "old crawl/notes.txt", [b"not an archive"])

    for target in ("new", "again"):
        report = convert_arc_files(
            spark, str(tmp_path / "old crawl"), str(tmp_path / target)
        )
        assert rows(report, "captures", "revisits", "damage") == [
            (4, 1, None),
            (5, 2, None),
        ]
    for name in ("a.arc.gz.warc.gz", "more/a.arc.warc.gz"):
        assert (tmp_path / "new" / name).read_bytes() == (
            tmp_path / "again" / name
        ).read_bytes()

    warc_df = read_warc_files(spark, str(tmp_path / "new")).withColumn(
        "name", substring_index("url", "/", -1)
    )
    actual = rows(
        warc_df,
        "name",
        "type",
        "payload",
        "payload_digest",
        "intact",
        "record_id",
        "refers_to",
    )
    assert [row[:3] for row in actual[2:]] == [
        ("early", "response", page),
        ("empty", "response", b""),
        ("file", "resource", page),
        ("huge", "response", huge),
        ("late", "revisit", b""),
        *[("short", "response", short)] * 2,
        *[("twice", "revisit", b"")] * 2,
    ]
    assert [row[1] for row in actual[:2]] == ["warcinfo"] * 2
    assert all(row[4] for row in actual) and len({row[5] for row in actual}) == len(
        actual
    )
    revisit_targets = {(row[3], row[6]) for row in actual if row[1] == "revisit"}
    assert revisit_targets == {(f"sha256:{sha256(page).hexdigest()}", actual[2][5])}


def test_conversion_writes_one_gzip_member_per_record_and_keeps_records_before_truncation(
    spark, tmp_path
):
    captures = [
        (f"http://example.org/{n}", "20010101000000", HTTP_HEADER + b"page")
        for n in range(3)
    ]
    source = tmp_path / "old/a.arc.gz"
    write_archive(source, make_arc_records(1, *captures))
    source.write_bytes(source.read_bytes()[:-30])
    ((num_converted, error_message),) = rows(
        convert_arc_files(spark, str(source), str(tmp_path / "new")),
        "captures",
        "damage",
    )
    assert num_converted == 2 and "ended before" in error_message

    remaining = (tmp_path / "new/a.arc.gz.warc.gz").read_bytes()
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [len(list(read_warc(io.BytesIO(member)))) for member in members] == [1, 1, 1]
    assert members[1].startswith(b"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:")
    assert members[1].endswith(
        b"\r\nContent-Length: 48\r\n\r\n" + HTTP_HEADER + b"page\r\n\r\n"
    )


def test_modified_block_fails_integrity_check(spark, tmp_path):
    record = serialize_warc_record({"WARC-Type": "resource"}, b"good")
    write_archive(tmp_path / "a.warc", [record, record.replace(b"good", b"evil")])
    assert rows(read_warc_files(spark, str(tmp_path)), "payload", "intact") == [
        (b"evil", False),
        (b"good", True),
    ]


def test_no_archives_returns_no_rows_and_non_empty_target_is_rejected(spark, tmp_path):
    write_archive(tmp_path / "old/notes.txt", [b"keep"])
    assert (
        rows(convert_arc_files(spark, str(tmp_path / "old"), str(tmp_path / "new")))
        == []
    )
    assert rows(read_warc_files(spark, str(tmp_path / "new"))) == []
    with pytest.raises(FileExistsError):
        convert_arc_files(spark, str(tmp_path / "new"), str(tmp_path / "old"))
