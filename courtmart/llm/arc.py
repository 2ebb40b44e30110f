"""Reader for legacy ARC web archives (versions 1 and 2)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from courtmart.llm.archive_files import read_exactly, read_records

# Header patterns by version. Old crawlers left spaces in URLs and content types, so matching anchors on the date.
_COMMON_HEADER_PATTERN = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<content_type>.*?)"
)
HEADER_LINES = {
    1: re.compile(rf"{_COMMON_HEADER_PATTERN} (?P<length>\d+)", re.ASCII),
    2: re.compile(
        rf"{_COMMON_HEADER_PATTERN} (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ (?P<length>\d+)",
        re.ASCII,
    ),
}
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_COLUMNS = (
    "version int, url string, ip string, date string, content_type string, status string, checksum string, "
    "location string, http_head binary, payload binary"
)


def split_http(block: bytes) -> dict[str, bytes]:
    """Split a stored HTTP response into `http_head` (empty if absent) and `payload`."""
    header_end = match.end() if (match := _HTTP_HEAD.match(block)) else 0
    return {"http_head": block[:header_end], "payload": block[header_end:]}


def _to_iso_timestamp(digits: str) -> str:
    fields = [
        digits[:4],
        *(digits[start : start + 2] for start in range(4, len(digits), 2)),
    ]
    return f"{datetime(*map(int, fields)).isoformat()}Z"


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """The captures of one file. Each version block says how to read the header lines that follow it."""
    version = None
    for raw_line in stream:
        if not (line := raw_line.strip().decode(errors="replace")):
            continue
        block = read_exactly(stream, line.rpartition(" ")[2])
        if line.startswith("filedesc://"):
            version = int(block.partition(b" ")[0])
        elif version not in HEADER_LINES:
            raise ValueError(
                "no version block of version 1 or 2 comes before the record"
            )
        elif header := HEADER_LINES[version].fullmatch(line):
            is_http = header["url"].lower().startswith(("http:", "https:"))
            record = header.groupdict() | (
                split_http(block) if is_http else {"http_head": b"", "payload": block}
            )
            try:
                record["date"] = _to_iso_timestamp(header["date"])
            except ValueError:
                record["error"] = "impossible date"
            yield record | {"version": version}
        else:
            yield {
                "version": version,
                "payload": block,
                "error": f"unreadable header line {line[:200]!r}",
            }


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files at `path` into one row per capture. `date` is ISO 8601 and `error` is null for valid records.

    Records are delimited only by their declared lengths, so payloads may contain arbitrary bytes. A malformed header
    line or date does not affect later records as long as the length can be parsed.
    """
    return read_records(spark, path, parse_arc, _COLUMNS)
