"""Small-file I/O via the Hadoop FileSystem API, supporting any path Spark can read (HDFS, object stores, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    # Serialize all paths in the JVM as `{a,b}`, because fetching them individually costs several Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    entries = f",{listing[1:-1]}".split(f",{filesystem.getUri().getScheme()}:/")[1:]
    if len(entries) != len(paths):
        raise OSError(f"cannot tell the entries of {directory} apart")
    return sorted(entry.rpartition("/")[2] for entry in entries)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def total_bytes(spark: SparkSession, directory: str) -> int:
    filesystem, hadoop_path = _resolve_path(spark, directory)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises FileExistsError instead of overwriting an existing file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        filesystem.delete(temp_path, False)
        raise FileExistsError(path)


class OwnedFolder:
    """A uniquely named directory. Only these may be modified or deleted, since no other writer shares the path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def rename_file(self, name: str, new_name: str) -> None:
        filesystem, hadoop_path = _resolve_path(self._spark, f"{self.path}/{name}")
        if not filesystem.rename(
            hadoop_path, _resolve_path(self._spark, f"{self.path}/{new_name}")[1]
        ):
            raise OSError(f"cannot rename {name} in {self.path}")

    def remove(self) -> None:
        filesystem, hadoop_path = _resolve_path(self._spark, self.path)
        filesystem.delete(hadoop_path, True)
