"""Tests for archive round trips, compatibility with the standard ZIP and gzip modules, and errors on corrupt input."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from motorlake.llm import queries
from motorlake.llm.archive_reader import read_archives, resolve_revisits
from motorlake.llm.archive_writer import write_archives
from motorlake.llm.warc_records import decode_record, encode_record, format_cdxj_line
from motorlake.llm.zip_directory import BadArchiveError, read_directory, stream_member
from motorlake.sources.staging import stage
from motorlake.sources.tables import create_literal_df
from tests.helpers import sort_rows, rows
from tests.llm.corpus import random_prose

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 2, 1, tzinfo=UTC)


def make_zip(members: dict[str, tuple[bytes, int]], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, (content, method) in members.items():
            package.writestr(name, content, method)
    return buffer.getvalue()


def read_package(spark, folder, content: bytes):
    (folder / "other.wacz").write_bytes(content)
    return read_archives(
        create_literal_df(
            spark, [(str(folder / "other.wacz"),)] * 2 + [(None,)], "path string"
        )
    )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100, 0])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + bytes(40)])
def test_reads_members_from_zip_and_zip64_directories(monkeypatch, zip64_from, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "a": (b"", 0),
        "é/b": (random_prose(1, 30_000).encode(), 8),
        "c": (b"PK\x01\x02" * 99, 0),
        "d": (b"x", 8),
    }
    file = pa.BufferReader(make_zip(members, comment))
    assert {
        m.name: (b"".join(stream_member(file, m)), m.method)
        for m in read_directory(file)
    } == members
    assert read_directory(pa.BufferReader(make_zip({}))) == []


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-1], lambda data: data[40:], lambda data: b""]
)
def test_rejects_corrupt_zip_directory(damage):
    with pytest.raises(BadArchiveError):
        read_directory(pa.BufferReader(damage(make_zip({"a": (bytes(99), 0)}))))


def test_decodes_chunked_bodies_and_folded_headers():
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n3;x=y\r\n\r\nc\r\n0\r\n\r\n"
    record = decode_record(
        encode_record(
            {"Content-Type": "application/http;\r\n\tmsgtype=response"}, block
        )
    )
    assert (record.fields["content-type"], record.payload) == (
        "application/http; msgtype=response",
        b"ab\r\nc",
    )


def test_reads_third_party_package_with_compressed_index(spark, tmp_path):
    compressed = [
        encode_record({"WARC-Type": "resource"}, f"text {n}".encode()) for n in range(3)
    ]
    uncompressed = gzip.decompress(compressed[2])
    first_size, second_size, _ = map(len, compressed)
    locations = [
        ("a.warc.gz", 0, first_size),
        ("a.warc.gz", first_size, second_size),
        ("b.warc", 0, len(uncompressed)),
    ]
    lines = [
        format_cdxj_line(
            "http://x/", "2024", filename=name, offset=str(offset), length=size
        )
        for name, offset, size in locations
    ]
    index = b"".join(
        gzip.compress(line.encode()) for line in ["!meta 0 {}\n", *lines, lines[0]]
    )
    members = {"archive/b.warc": (uncompressed, 0), "indexes/i.cdx.gz": (index, 0)}
    members["archive/a.warc.gz"] = (compressed[0] + compressed[1], 0)
    assert rows(read_package(spark, tmp_path, make_zip(members)), "payload") == [
        (b"text 0",),
        (b"text 1",),
        (b"text 2",),
    ]
    error_cases = {
        "as a whole": {"archive/b.warc": (uncompressed, 8)},
        "points outside": {"archive/b.warc": (uncompressed[:9], 0)},
    }
    for message, invalid_members in error_cases.items():
        with pytest.raises(PythonException, match=f"other.wacz: .*{message}"):
            read_package(spark, tmp_path, make_zip(members | invalid_members)).collect()


def test_edge_case_pages_round_trip_across_multiple_packages(
    spark, tmp_path, at_any_size
):
    # The line breaks in a URL and the record embedded in a page are crafted to attempt header and record injection.
    pages = [
        (n, f"http://x/{n}", random_prose(n, 300) if n % 3 else "a copy")
        for n in range(90)
    ]
    injected_record = "\r\n\r\nWARC/1.1\r\n\r\n"
    pages += [
        (100, None, None),
        (101, "", ""),
        (None, "http://x/ é\r\nWARC-Type: revisit", "é"),
    ]
    pages += [(102, "u", injected_record)] * 2 + [
        (1, "u", injected_record),
        (None, None, "a copy"),
        (103, "u", random_prose(0, 400_000)),
    ]
    pages_df = create_literal_df(spark, pages, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "original", "size"], F.lit(1))
    )
    folder = tmp_path / "the 100% archive"
    packages = write_archives(pages_df, str(folder), CAPTURED_AT, package_bytes=6_000)
    (folder / "left by a lost executor.wacz").write_bytes(b"PK")
    records = resolve_revisits(stage(read_archives(packages, split_bytes=2_000)))
    original_ids = {"a copy": 87, "": 101, injected_record: 102}
    expected = []
    for page_id, _, html in pages:
        original_id = original_ids.get(html or "", page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, (html or "").encode(), *type_and_reference))
    actual_df = records.selectExpr(
        "bigint(page_id)", "payload", "record_type", "bigint(refers_to)"
    )
    assert rows(actual_df) == sort_rows(expected)
    assert records.filter("declared_digest != 'sha1:' || payload_digest").isEmpty()
    assert packages.count() > 8
    for (path,) in rows(packages, "path"):
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_respects_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    pages_df = create_literal_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    records = read_archives(
        write_archives(pages_df, str(tmp_path / "a"), CAPTURED_AT, min_revisit_bytes=3)
    )
    assert rows(records.filter("record_type = 'revisit'"), "page_id") == [("3",)]
    assert resolve_revisits(
        read_archives(
            write_archives(pages_df.limit(0), str(tmp_path / "b"), CAPTURED_AT)
        )
    ).isEmpty()


def test_sample_pages_round_trip(spark, data_dir, sample):
    payloads = {
        page["page_id"]: (page["html"] or "").encode() for page in sample("pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert (
        rows(queries.archived_pages(spark, data_dir).drop("url", "record_id"))
        == expected
    )
