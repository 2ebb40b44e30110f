"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write goes to a new folder
and is committed by a numbered manifest under `_versions` that lists the table's folders. A job that fails before the
commit leaves the table unchanged. A table supports one writer at a time, and cleanup of superseded folders is left to
the owner's retention policy (see `Table.superseded_folders`). Manifests must never be deleted.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtmart import filesystem
from courtmart.functions.text import map_literal
from courtmart.operators.columns import conform_to_schema
from courtmart.scratch import new_scratch_path

Check = Callable[[DataFrame], None]

_PERIOD_COLUMN = "table_period"
_NO_PERIOD = 0
# Partition id = period + bucket * _BUCKET_STRIDE.
_BUCKET_STRIDE = 1 << 32
PARTITION_BYTES_SETTING = "spark.courtmart.partitionBytes"
_DEFAULT_PARTITION_BYTES = 64 << 20


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (as DDL), unique key and surrogate id column.

    `period` builds the partition expression: each row's calendar period as an integer. A period larger than
    `spark.courtmart.partitionBytes` is hash-bucketed on `bucket_by`, which defaults to the key. A merge touches only
    the partitions present in its input, so its cost does not grow with the table. Rows with the same key must have
    the same `period` and `bucket_by` values.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    id_column: str | None = None
    period: Callable[[], Column] | None = None
    bucket_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class _Version:
    number: int = 0
    columns: str = ""
    last_id: int = 0
    folders: dict[str, int] = field(default_factory=dict)  # folder -> partition id
    buckets: dict[str, int] = field(
        default_factory=dict
    )  # period -> bucket count, for bucketed periods only


def _period_of(partition: int) -> int:
    return partition - round(partition / _BUCKET_STRIDE) * _BUCKET_STRIDE


def _version_file(table_path: str, version_number: int) -> str:
    return f"{table_path}/_versions/{version_number:012d}.json"


def _latest_version(spark: SparkSession, table_path: str) -> _Version:
    """Load the latest manifest. Versions are contiguous, so a binary search avoids listing a stream's long history."""

    def is_missing(version_number: int) -> bool:
        return not filesystem.exists(spark, _version_file(table_path, version_number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    last = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    return (
        _Version(
            **json.loads(filesystem.read_text(spark, _version_file(table_path, last)))
        )
        if last
        else _Version()
    )


class Table:
    """A snapshot of a table taken when it was opened, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self._version = _latest_version(spark, path)
        self._grown: set[int] = set()

    @property
    def is_empty(self) -> bool:
        return not self._version.folders

    @property
    def last_id(self) -> int:
        """The highest surrogate id stored since the table was last replaced."""
        return self._version.last_id

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions."""
        folders = self._version.folders
        selected = set(folders.values() if partitions is None else partitions)
        return self._scan(
            [folder for folder, partition in folders.items() if partition in selected]
        )

    def partition(self) -> Column:
        """Return an expression for each row's partition id."""
        return self._partition_under(self._version)

    def partitions_of(self, df: DataFrame) -> list[int]:
        return (
            conform_to_schema(df, self.schema)
            .agg(F.collect_set(self.partition()))
            .first()[0]
        )

    def replace(self, df: DataFrame, *, even_if_empty: bool = False) -> int:
        """Overwrite the table and return the number of rows written.

        Empty input usually means an upstream failure, so existing rows are kept unless `even_if_empty` is set.
        """
        return self._publish(df, _Version(), even_if_empty, None)

    def append(
        self,
        df: DataFrame,
        *,
        replacing: Collection[int] = (),
        check: Check | None = None,
        arranged: bool = False,
    ) -> int:
        """Append `df`, overwriting the partitions in `replacing`, and return the number of rows written.

        `check` validates the written rows and can raise to abort the commit. Set `arranged` to skip the rebalance
        when `df` is already clustered by table partition into well-sized tasks.
        """
        return self._publish(
            df, self._without(replacing), bool(replacing), check, arranged
        )

    def compact(self, max_folders: int = 64) -> None:
        """Rebucket oversized periods written by this instance, and compact partitions exceeding `max_folders`."""
        if self.spec.period and (resized := self._finer_buckets()):
            to_split = {
                partition
                for partition in self._version.folders.values()
                if str(_period_of(partition)) in resized
            }
            base = replace(
                self._without(to_split), buckets=self._version.buckets | resized
            )
            self._publish(self.read(to_split), base, True, None)
        folder_counts = Counter(self._version.folders.values())
        if fragmented := [
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        ]:
            self.append(self.read(fragmented), replacing=fragmented)
        self._grown.clear()

    def superseded_folders(self) -> list[str]:
        """Return the paths of old or uncommitted writes that the latest version does not reference."""
        active = {
            folder.partition("/")[0]
            for folder in _latest_version(self.spark, self.path).folders
        }
        names = filesystem.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("write-") and name not in active
        ]

    def _without(self, partitions: Collection[int]) -> _Version:
        dropped = set(partitions)
        entries = self._version.folders.items()
        return replace(
            self._version,
            folders={
                folder: part_id for folder, part_id in entries if part_id not in dropped
            },
        )

    def _partition_under(self, version: _Version) -> Column:
        period = (
            F.coalesce(self.spec.period(), F.lit(_NO_PERIOD))
            if self.spec.period
            else F.lit(_NO_PERIOD)
        )
        if not version.buckets:
            return period
        num_buckets = F.coalesce(
            map_literal(period.cast("string"), version.buckets), F.lit(1)
        )
        return (
            period
            + F.pmod(F.xxhash64(*self.spec.bucket_by or self.spec.key), num_buckets)
            * _BUCKET_STRIDE
        )

    def _finer_buckets(self) -> dict[str, int]:
        """Return new bucket counts for oversized periods, with headroom for each to double in size.

        Bucket size is estimated from the smaller of a period's first two buckets, as splitting cannot fix hot-key skew.
        """
        limit = int(
            self.spark.conf.get(PARTITION_BYTES_SETTING, str(_DEFAULT_PARTITION_BYTES))
        )
        if (
            self._version.number == 1
            and filesystem.total_bytes(self.spark, self.path) <= limit
        ):
            return {}
        counts = {
            period: self._version.buckets.get(str(period), 1) for period in self._grown
        }
        samples = {
            period: [period, period + _BUCKET_STRIDE][:count]
            for period, count in counts.items()
        }
        sizes: Counter[int] = Counter()
        for folder, partition in self._version.folders.items():
            if partition in samples.get(_period_of(partition), ()):
                sizes[partition] += filesystem.total_bytes(
                    self.spark, f"{self.path}/{folder}"
                )
        estimates = {
            period: min(sizes[partition] for partition in sample)
            for period, sample in samples.items()
        }
        return {
            str(period): counts[period] * (2 * size // limit)
            for period, size in estimates.items()
            if size > limit
        }

    def _publish(
        self,
        df: DataFrame,
        base: _Version,
        even_if_empty: bool,
        check: Check | None,
        arranged: bool = False,
    ) -> int:
        folder = filesystem.OwnedFolder(self.spark, self.path, "write")
        try:
            row_count, last_id = self._write(df, folder.path, base, arranged)
            new_folders = self._written_folders(folder) if row_count else {}
            if new_folders and check is not None:
                check(self._scan(new_folders))
        except Exception:
            folder.remove()
            raise
        if not new_folders:
            folder.remove()
        if new_folders or even_if_empty or self._version.number == 0:
            number = self._version.number + 1
            folders = base.folders | new_folders
            version = _Version(
                number,
                self.spec.columns,
                max(base.last_id, last_id),
                folders,
                base.buckets,
            )
            filesystem.create_text_atomically(
                self.spark,
                _version_file(self.path, number),
                json.dumps(asdict(version)),
            )
            self._version = version
            self._grown.update(map(_period_of, new_folders.values()))
        return row_count

    def _write(
        self, df: DataFrame, path: str, version: _Version, arranged: bool
    ) -> tuple[int, int]:
        df = conform_to_schema(df, self.schema)
        partition_columns = []
        if self.spec.period is not None:
            df = df.withColumn(_PERIOD_COLUMN, self._partition_under(version))
            # Rebalancing splits large periods across tasks and coalesces small ones, which keeps files well sized.
            df = df if arranged else df.hint("rebalance", _PERIOD_COLUMN)
            partition_columns = [_PERIOD_COLUMN]
        observation = Observation()
        last_id = F.max(self.spec.id_column or F.lit(0))
        df.observe(
            observation, F.count("*").alias("rows"), last_id.alias("last_id")
        ).write.parquet(path, partitionBy=partition_columns)
        metrics = observation.get
        return metrics["rows"], metrics["last_id"] or 0

    def _written_folders(self, folder: filesystem.OwnedFolder) -> dict[str, int]:
        if self.spec.period is None:
            return {folder.name: _NO_PERIOD}
        names = [
            name
            for name in filesystem.list_names(self.spark, folder.path)
            if name.startswith(_PERIOD_COLUMN)
        ]
        return {f"{folder.name}/{name}": int(name.partition("=")[2]) for name in names}

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(1).select().limit(0), self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )


@dataclass(frozen=True)
class Area:
    """A folder of tables, such as one layer of the warehouse."""

    spark: SparkSession
    path: str

    @classmethod
    def empty(cls, spark: SparkSession) -> Area:
        """Return a new area in the shared checkpoint folder, for a run with no prior state."""
        return cls(spark, new_scratch_path(spark, "area"))

    def child(self, name: str) -> Area:
        return Area(self.spark, f"{self.path}/{name}")

    def table(self, spec: TableSpec) -> Table:
        """Open a table. If it does not exist yet, it reads as empty and is created on first write."""
        return Table(self.spark, f"{self.path}/{spec.name}", spec)

    def keep(self, name: str, df: DataFrame) -> int:
        """Overwrite table `name` with `df`, even if `df` is empty, and return the row count."""
        columns = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}" for column in df.schema
        )
        return self.table(TableSpec(name, columns)).replace(df, even_if_empty=True)

    def read(self, name: str) -> DataFrame:
        """Read an existing table using the schema of its latest version."""
        version = _latest_version(self.spark, f"{self.path}/{name}")
        if version.number == 0:
            raise FileNotFoundError(f"no table {name} in {self.path}")
        return self.table(TableSpec(name, version.columns)).read()

    def table_names(self) -> list[str]:
        names = filesystem.list_names(self.spark, self.path)
        return [
            name
            for name in names
            if _latest_version(self.spark, f"{self.path}/{name}").number
        ]
