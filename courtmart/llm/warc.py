"""Convert ARC captures to WARC 1.1 records and read WARC files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.llm.arc import read_arc, split_http
from courtmart.llm.archive_files import read_exactly, read_records, write_records
from courtmart.llm.frames import broadcast_if_small
from courtmart.operators.joins import join_lookup
from courtmart.scratch import Scratch, stored

# Values defined by the WARC 1.1 standard.
VERSION_LINE = "WARC/1.1\r\n"
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_KEYS = ["file", "record_no"]


class ConversionResult(NamedTuple):
    """The WARC output directory and the rejected records (`file`, `record_no`, `error`)."""

    path: str
    rejects: DataFrame


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    parent_dir: str,
    min_revisit_bytes: int = 100,
    rank: Column | None = None,
) -> ConversionResult:
    """Write a WARC record for every valid capture at `arc_path` to a new directory under `parent_dir`.

    HTTP captures become `response` records and all others become `resource` records. Payloads of at least
    `min_revisit_bytes` are deduplicated: the first capture stores the payload and the rest become `revisit` records
    referring to it. Captures are ordered by `rank`, an expression over the `read_arc` columns that defaults to the
    date, and then by file and record number.

    Empty payloads and duplicate captures each get a record, and empty input produces no records. Record IDs are derived
    from the file and record number, so reruns produce the same records. Deduplication groups digests, not payloads.
    """
    captures = read_arc(spark, arc_path).withColumns(
        {
            "rank": F.col("date") if rank is None else rank,
            "digest": F.sha2("payload", 256),
            "bytes": F.octet_length("payload"),
            "record_id": _uuid5_record_id(F.concat_ws("#", *_RECORD_KEYS)),
        }
    )
    with Scratch(spark) as scratch:
        index = scratch.save(
            captures.select(
                *_RECORD_KEYS,
                "rank",
                "digest",
                "bytes",
                "record_id",
                "url",
                "date",
                "error",
            )
        )
        revisits = scratch.save(
            _find_revisits(
                index.filter(F.isnull("error") & (F.col("bytes") >= min_revisit_bytes))
            )
        )
        valid_captures = captures.filter("error IS NULL").join(
            broadcast_if_small(revisits), _RECORD_KEYS, "left"
        )
        path = write_records(
            valid_captures.select(_build_record()),
            _build_warcinfo_record,
            parent_dir,
            "warc",
        )
        return ConversionResult(
            path,
            stored(index.filter("error IS NOT NULL").select(*_RECORD_KEYS, "error")),
        )


def _uuid5_record_id(name: Column) -> Column:
    """Build a record ID from the version 5 UUID of `name` in the URL namespace."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = r"(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(
        F.overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the key of each record with a duplicate payload, and the `original` record it refers to."""
    original = F.min(F.struct("rank", *_RECORD_KEYS, "record_id", "url", "date")).alias(
        "original"
    )
    originals = (
        index.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = join_lookup(
        index.select(*_RECORD_KEYS, "record_id", "digest"),
        originals,
        ["digest"],
        "inner",
    )
    return duplicates.filter("record_id != original.record_id").select(
        *_RECORD_KEYS, "original"
    )


def _format_header(fields: Mapping[str, Column]) -> Column:
    """Serialize a WARC header, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", F.lit(VERSION_LINE), *lines, F.lit("\r\n")).cast("binary")


def _escape_uri(url_col: str) -> Column:
    return F.replace(
        F.replace(url_col, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
    )


def _build_record() -> Column:
    is_revisit = F.col("original").isNotNull()
    is_http = F.octet_length("http_head") > 0
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    declared_type = F.when(
        F.col("content_type").rlike(r"^[ -~]+/[ -~]+\z"), F.col("content_type")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit")
        .when(is_http, "response")
        .otherwise("resource"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": _escape_uri("url"),
        "WARC-IP-Address": F.when(~F.col("ip").isin("-", "0", "0.0.0.0"), F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": _escape_uri("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "Content-Type": F.coalesce(
            F.when(is_http, HTTP_RESPONSE),
            declared_type,
            F.lit("application/octet-stream"),
        ),
        "Content-Length": F.octet_length(block),
    }
    return F.concat(_format_header(fields), block, F.lit(b"\r\n\r\n")).alias("record")


def _build_warcinfo_record(first_record: bytes) -> bytes:
    """Build a file's leading `warcinfo` record, deriving its ID and date from `first_record`."""
    record_id, date = re.search(
        rb"WARC-Record-ID: (\S+)\r\nWARC-Date: (\S+)", first_record
    ).groups()
    fields = "software: courtmart\r\nformat: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"
    return (
        f"{VERSION_LINE}WARC-Type: warcinfo\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, record_id.decode()).urn}>\r\nWARC-Date: {date.decode()}\r\n"
        f"Content-Type: application/warc-fields\r\nContent-Length: {len(fields)}\r\n\r\n{fields}\r\n\r\n"
    ).encode()


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one WARC file, lowercasing header names and joining folded header lines."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:40]!r}")
        headers, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and line[0] in " \t":
                headers[name] += f" {line.strip()}"
            else:
                field, _, value = line.partition(":")
                headers[name := field.lower()] = value.strip()
        block = read_exactly(stream, headers.get("content-length", ""))
        is_http = headers.get("content-type", "").startswith("application/http")
        yield {"headers": headers} | (
            split_http(block) if is_http else {"http_head": b"", "payload": block}
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into one row per record: `file`, `record_no`, `headers`, `http_head`, `payload` and `error`."""
    return read_records(
        spark,
        path,
        parse_warc,
        "headers map<string, string>, http_head binary, payload binary",
    )


def with_original_records(records: DataFrame, **columns: Column) -> DataFrame:
    """Return each capture's `record_type`, the given `columns`, and the same columns of its `original` as a struct.

    The original is the record that stores the payload: the referenced record for a revisit, otherwise the record itself.
    """
    headers = F.col("headers")
    original_id = F.when(
        headers["warc-type"] == "revisit", headers["warc-refers-to"]
    ).otherwise(headers["warc-record-id"])
    captures = stored(
        records.filter(
            headers["warc-type"].isin("response", "resource", "revisit")
        ).select(
            headers["warc-type"].alias("record_type"),
            original_id.alias("holder"),
            F.struct(*(column.alias(name) for name, column in columns.items())).alias(
                "facts"
            ),
        )
    )
    originals = captures.filter("record_type != 'revisit'").selectExpr(
        "holder", "facts AS original"
    )
    return captures.join(originals, "holder", "left").select(
        "record_type", "facts.*", "original"
    )
