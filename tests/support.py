"""Helpers for building input rows and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtmart.sources.landed import SCHEMAS
from courtmart.statements import statement
from tests.brute_force.site import SiteReference


def get_test_data_path(name: str) -> Path:
    """Return the path to a directory of landed tables under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


class Sample:
    """A directory of landed tables with two independent reference implementations: DuckDB SQL and brute force."""

    def __init__(
        self, folder: Path, overrides: Mapping[str, Path] | None = None
    ) -> None:
        self.folder = folder
        self.path = str(folder)
        self.database = duckdb.connect()
        for table_name in SCHEMAS:
            file_path = (overrides or {}).get(
                table_name, folder / f"{table_name}.parquet"
            )
            self.database.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_path}'"
            )

    def sql(self, query: str) -> list[tuple]:
        return self.database.sql(query).fetchall()

    @cached_property
    def site(self) -> SiteReference:
        return SiteReference(self.sql, self.sql(statement("stage_schedule")))


def make_arrow_table(schema_ddl: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples, or from dicts that may omit null columns."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def write_landed_table(
    file_path: Path, table_name: str, rows: Iterable[tuple | dict]
) -> Path:
    """Write rows of a landed table to a Parquet file."""
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), file_path)
    return file_path


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from rows. `schema` is a DDL string or the name of a landed table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples. Floats are compared last so that rounding error does not determine the order."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))

    def sort_key(row: tuple) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"of {len(actual)} rows for {len(expected)} expected:\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected):][:3]}, missing {expected[len(actual):][:3]}"


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
