"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from courtmart.filesystem import OwnedFolder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
            or sc.getCheckpointDir()
            or _create_temp_dir(spark)
        )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_temp_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="courtmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return OwnedFolder(spark, get_checkpoint_dir(spark), prefix).path


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to avoid recomputing a result that is reused or returned to the caller."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _materialize_parquet(
    df: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the checkpoint directory. The files are retained because results read them."""
    return _materialize_parquet(df, new_scratch_path(df.sparkSession, "stored"))


class Scratch:
    """Context manager for temporary Parquet datasets that are deleted on exit.

    Unlike a checkpoint, Parquet supports column pruning and provides accurate size statistics for join planning.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = OwnedFolder(spark, get_checkpoint_dir(spark), "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def save(
        self, df: DataFrame, *partition_by: str, compression: str | None = None
    ) -> DataFrame:
        """Write `df` as Parquet and read it back. `compression` defaults to the session's codec."""
        return _materialize_parquet(
            df,
            f"{self._folder.path}/{uuid.uuid4().hex}",
            *partition_by,
            compression=compression,
        )
