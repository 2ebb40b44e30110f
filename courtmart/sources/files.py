"""Read raw downloaded files into the landing table schemas so that any job can consume them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.functions.text import extract_or_null
from courtmart.operators.columns import explode_with_position


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as one row with its full path, contents and UTC modification time."""
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("_metadata.file_modification_time")
    )
    return files.select("_metadata.file_path", "value", modified_at).toDF(
        "file", "text", "written_at"
    )


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _path_part(position: int) -> Column:
    """Return the path segment at `position`, percent-decoded to match its name on the file system."""
    return _percent_decode(F.try_element_at(F.split("file", "/"), F.lit(position)))


def _download_id() -> Column:
    return F.xxhash64("file", "written_at")


def team_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one team file into the `team_lines` schema. The file is read whole to preserve line order."""
    lines = F.split(F.regexp_replace("text", r"\A\uFEFF|\r?\n\z", ""), r"\r?\n")
    numbered_lines = explode_with_position(
        _read_files(spark, path), lines, "line_no", "line_text"
    )
    return numbered_lines.select(F.col("line_no").cast("bigint"), "line_text")


def schedule_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files at `<path>/<site>/<any name>` into the `schedule_feeds` schema, dated by modification time.

    Hive-style partitions can supply the metadata instead: `site=<site>/fetched_us=<epoch microseconds>/feed_id=<id>/`.
    """

    def get_partition_value(position: int, key: str) -> Column:
        return extract_or_null(_path_part(position), rf"(?s)\A{key}=(.*)")

    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    fetched_at = F.timestamp_add(
        "MICROSECOND", get_partition_value(-3, "fetched_us").try_cast("bigint"), epoch
    )
    return _read_files(spark, path).select(
        F.coalesce(
            get_partition_value(-2, "feed_id").try_cast("bigint"), _download_id()
        ).alias("feed_id"),
        F.coalesce(
            _percent_decode(get_partition_value(-4, "site")), _path_part(-2)
        ).alias("site"),
        F.coalesce(fetched_at, "written_at").alias("fetched_at"),
        F.col("text").alias("feed_json"),
    )


def site_pages(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read HTML files under `path` into the `site_pages` schema. File names are percent-encoded URLs."""
    return _read_files(spark, path).select(
        _download_id().alias("page_id"),
        _percent_decode(_path_part(-1)).alias("url"),
        F.col("written_at").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("text").alias("html"),
    )
