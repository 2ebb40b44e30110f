"""Read and write web archive files through Spark, so that any Spark-supported storage works."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtmart.filesystem import OwnedFolder, list_names

_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096


def read_exactly(stream: BinaryIO, declared_length: str) -> bytes:
    """Read exactly `declared_length` bytes. Reads are chunked because a corrupt length may be huge."""
    if not (declared_length.isascii() and declared_length.isdigit()):
        raise ValueError(f"unreadable length {declared_length[:40]!r}")
    buffer = bytearray()
    while remaining := int(declared_length) - len(buffer):
        if not (chunk := stream.read(min(remaining, _BATCH_BYTES))):
            raise ValueError(f"the file ends {remaining} bytes before its record does")
        buffer += chunk
    return bytes(buffer)


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    columns_ddl: str,
) -> DataFrame:
    """Parse each plain or gzipped file with `parse`, adding `file`, `record_no` and `error` columns.

    On corruption, emit one row with only those three columns set and skip the rest of the file, because later lengths
    cannot be trusted. Each task holds one raw file (typically 100 MB to 1 GB) and a few megabytes of parsed records.
    """
    schema = StructType.fromDDL(
        f"file string, record_no long, {columns_ddl}, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_content(content: bytes) -> Iterator[dict]:
        stream = io.BytesIO(content)
        try:
            yield from parse(
                gzip.GzipFile(fileobj=stream)
                if content.startswith(b"\x1f\x8b")
                else stream
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"error": str(error)}

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record_no, record in enumerate(parse_content(content.as_py())):
                    rows.append(record | {"file": file, "record_no": record_no})
                    buffered_bytes += len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, schema)
    )


def write_records(
    records_df: DataFrame,
    build_header: Callable[[bytes], bytes],
    parent_dir: str,
    archive_format: str,
) -> str:
    """Write a single binary column to `*.<archive_format>.gz` files in a new folder under `parent_dir`; return its path.

    Each record is a separate gzip member, so readers can seek to it. Each file starts with the result of calling
    `build_header` on its first record. Spark's text writer commits the files, so failed tasks leave no partial output.
    """
    empty_member = gzip.compress(b"", mtime=0)

    def compress_record(record: bytes) -> bytes:
        # The text writer requires a line separator. A gzip member ends in the high byte of its length, so reuse that.
        member = gzip.compress(record, compresslevel=1, mtime=0)
        return (member if member.endswith(b"\0") else member + empty_member)[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(filter(len, batches)):
            header = (
                []
                if batch_idx
                else [compress_record(build_header(batch[0][0].as_py()))]
            )
            yield pa.record_batch(
                {
                    "line": header
                    + [compress_record(record.as_py()) for record in batch[0]]
                }
            )

    folder = OwnedFolder(records_df.sparkSession, parent_dir, archive_format)
    lines_df = records_df.mapInArrow(compress_batches, "line binary").select(
        F.col("line").cast("string")
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(
        folder.path, compression="none", lineSep="\0"
    )
    for name in list_names(records_df.sparkSession, folder.path):
        if name.endswith(".txt"):
            folder.rename_file(name, f"{name.removesuffix('.txt')}.{archive_format}.gz")
    return folder.path
