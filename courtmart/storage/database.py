"""Publish tables to a relational database over JDBC, and read tables and query results from it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from courtmart.session import run_concurrently

URL_SETTING = "spark.courtmart.jdbc.url"
CONNECTIONS_SETTING = "spark.courtmart.jdbc.connections"
_SLOT_VIEW = "courtmart_slot"


@dataclass(frozen=True)
class Database:
    """A JDBC client. `properties` holds credentials and other options; `connections` is the limit per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Create a `Database` from the session configuration."""
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections)))
        return cls(spark, spark.conf.get(URL_SETTING), connections=connections)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self._reader().option("query", sql).load()

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on a numeric column."""
        low, high = self.query(
            f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table}'
        ).first()
        options = {
            "partitionColumn": partition_column,
            "lowerBound": low or 0,
            "upperBound": (high or 0) + self.connections,
        }
        return (
            self._reader()
            .options(dbtable=table, numPartitions=self.connections, **options)
            .load()
        )

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace the published tables, so that reporting tools never see a mix of old and new data.

        Each name is a view over one of two blue-green slots, `<name>_a` and `<name>_b`. The inactive slot is loaded
        and its row counts validated, then one transaction switches all views to it. Always publish the same set of
        names together.
        """
        target_slot = "b" if self._live_slot() == "a" else "a"
        run_concurrently(
            self.spark,
            *(
                partial(self._fill, f"{name}_{target_slot}", df)
                for name, df in tables.items()
            ),
        )
        views = {name: f"AS SELECT * FROM {name}_{target_slot}" for name in tables}
        views[_SLOT_VIEW] = f"(slot) AS VALUES ('{target_slot}')"
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            for name, definition in views.items():
                if _has_view(connection, name):
                    statement.execute(f"DROP VIEW {name}")
                statement.execute(f"CREATE VIEW {name} {definition}")

    def _fill(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, mode="overwrite", properties=dict(self.properties))
        # A task retried after its commit inserts duplicates, so validate the row count before the slot goes live.
        expected_count = df.count()
        actual_count = self.query(f"SELECT COUNT(*) AS total FROM {table}").first()[0]
        if actual_count != expected_count:
            raise RuntimeError(
                f"{table} holds {actual_count} rows instead of {expected_count}; nothing was published, try again"
            )

    def _live_slot(self) -> str | None:
        with self._transaction() as connection:
            is_published = _has_view(connection, _SLOT_VIEW)
        return (
            self.query(f"SELECT slot FROM {_SLOT_VIEW}").first()[0]
            if is_published
            else None
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=10_000, **self.properties
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except Exception:
                connection.rollback()
                raise


def _has_view(connection, name: str) -> bool:
    metadata = connection.getMetaData()
    identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    with closing(
        metadata.getTables(None, connection.getSchema(), identifier, None)
    ) as result_set:
        return result_set.next()


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by `spark.courtmart.jdbc.url`.

    If the URL is unset in local mode, fall back to an in-memory Derby database for trying out exports. It is
    visible only to the current process and is dropped when the `with` block exits.
    """
    if spark.conf.get(URL_SETTING, None):
        yield Database.configured(spark)
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    jvm = spark._jvm
    jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:courtmart_{uuid.uuid4().hex}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop by throwing an exception.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
