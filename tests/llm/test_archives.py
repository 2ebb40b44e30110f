"""Tests for ARC to WARC conversion. All captures, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtmart.llm.arc import parse_arc
from courtmart.llm.archive_files import write_records
from courtmart.llm.warc import (
    convert_arc_to_warc,
    parse_warc,
    read_warc,
    with_original_records,
)
from tests.support import assert_same_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Contains every byte value, plus sequences that mimic WARC and ARC record headers.
ADVERSARIAL_PAYLOAD = (
    bytes(range(256))
    + b"\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 192.0.2.9 19990101000000 text/html 5\n"
)


def make_arc_record(
    url: str, block: bytes, version: int = 1, date: str = "19961104142103"
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/plain{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_header(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc", b"%d 0 Test\nURL IP-address\n" % version, version
    )


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("arc")
    v1_records = [
        make_arc_record(
            "http://a.example/with space",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            date="20010203040506",
        ),
        make_arc_record("http://a.example/empty", HTTP_HEADER),
        make_arc_record("http://a.example/undated", HTTP_HEADER, date="19961399000000"),
        b"nonsense 2\nxy\n",
        make_arc_record("ftp://a.example/notes", b"HTTP/1.0 is a protocol\n\n"),
    ]
    v2_records = [
        make_arc_record("http://b.example/", HTTP_HEADER + ADVERSARIAL_PAYLOAD, 2),
        make_arc_record("http://b.example/empty", HTTP_HEADER, 2),
    ]
    (arc_dir / "one.arc").write_bytes(
        b"".join(
            [
                make_arc_header(1),
                *v1_records,
                make_arc_record("http://a.example/cut", HTTP_HEADER)[:-9],
            ]
        )
    )
    (arc_dir / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [make_arc_header(2), *v2_records]))
    )
    (arc_dir / "three.arc.gz").write_bytes(gzip.compress(make_arc_header(1))[:20])
    return convert_arc_to_warc(
        spark, str(arc_dir), str(tmp_path_factory.mktemp("warc"))
    )


def test_preserves_payloads_and_writes_later_duplicates_as_revisit_records(
    spark, converted
):
    headers = F.col("headers")
    columns = {
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "payload": F.col("payload"),
    }
    result_df = with_original_records(read_warc(spark, converted.path), **columns)
    default_date = "1996-11-04T14:21:03Z"
    assert_same_rows(
        result_df.select(
            "url", "record_type", "date", "original.url", "original.payload"
        ),
        [
            (
                "http://a.example/with%20space",
                "revisit",
                "2001-02-03T04:05:06Z",
                "http://b.example/",
                ADVERSARIAL_PAYLOAD,
            ),
            (
                "http://a.example/empty",
                "response",
                default_date,
                "http://a.example/empty",
                b"",
            ),
            (
                "ftp://a.example/notes",
                "resource",
                default_date,
                "ftp://a.example/notes",
                b"HTTP/1.0 is a protocol\n\n",
            ),
            (
                "http://b.example/",
                "response",
                default_date,
                "http://b.example/",
                ADVERSARIAL_PAYLOAD,
            ),
            (
                "http://b.example/empty",
                "response",
                default_date,
                "http://b.example/empty",
                b"",
            ),
        ],
    )


def test_reports_corrupt_records_by_file_and_record_number(converted):
    locations_df = converted.rejects.select(
        F.substring_index("file", "/", -1), "record_no"
    )
    assert_same_rows(
        locations_df,
        [("one.arc", 2), ("one.arc", 3), ("one.arc", 5), ("three.arc.gz", 0)],
    )


def test_writes_gzipped_warc_with_valid_digests_and_unique_ids(converted):
    ids = []
    files = Path(converted.path).glob("*.warc.gz")
    for content in filter(None, (gzip.decompress(file.read_bytes()) for file in files)):
        warcinfo, *captures = parse_warc(io.BytesIO(content))
        assert warcinfo["headers"]["warc-type"] == "warcinfo" and content.endswith(
            b"\r\n\r\n"
        )
        for capture in captures:
            digest = hashlib.sha256(
                capture["http_head"] + capture["payload"]
            ).hexdigest()
            assert capture["headers"]["warc-block-digest"] == f"sha256:{digest}"
            ids.append(uuid.UUID(capture["headers"]["warc-record-id"].strip("<>")))
    assert len(set(ids)) == 5 and {record_id.version for record_id in ids} == {5}


def test_writes_16_mib_record_without_truncation(spark, tmp_path):
    records_df = spark.range(1, numPartitions=1).select(
        F.repeat(F.lit("x"), 1 << 24).cast("binary")
    )
    (file,) = Path(
        write_records(records_df, lambda _: b"first", str(tmp_path), "arc")
    ).glob("*.arc.gz")
    assert gzip.decompress(file.read_bytes()) == b"first" + b"x" * (1 << 24)


def test_parses_records_using_preceding_version_block():
    concatenated = (
        make_arc_header(2)
        + make_arc_record("http://a.example/", HTTP_HEADER, 2)
        + make_arc_header(1)
        + make_arc_record("http://a.example/", HTTP_HEADER)
    )
    captures = parse_arc(io.BytesIO(concatenated))
    assert [(capture["version"], capture.get("status")) for capture in captures] == [
        (2, "200"),
        (1, None),
    ]
    with pytest.raises(ValueError, match="version block"):
        list(parse_arc(io.BytesIO(make_arc_record("http://a.example/", HTTP_HEADER))))
