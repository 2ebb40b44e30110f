"""Transform layer: cast staged text to typed columns and fill in placeholders. Malformed values never fail a load."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtmart.functions.clock import game_clock, clock_to_rounded_seconds
from courtmart.functions.court import shot_made
from courtmart.functions.players import (
    clean_experience,
    clean_nationality,
    clean_weight,
)
from courtmart.functions.text import is_present, or_placeholder, strip_to_number
from courtmart.operators.columns import conform_to_schema
from courtmart.operators.ids import assign_dense_ids, assign_ids_from_scan
from courtmart.plans import schema
from courtmart.plans.schema import Layer
from courtmart.scratch import Scratch
from courtmart.session import run_concurrently
from courtmart.sources import team_file
from courtmart.sources.landed import Landed
from courtmart.storage.tables import Area, Table, TableSpec


def _select_spec_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Conform `df` to the table's schema, excluding the id column, which is assigned on write."""
    fields = [
        field
        for field in StructType.fromDDL(spec.columns)
        if field.name != spec.id_column
    ]
    return conform_to_schema(df, StructType(fields))


def clean_schedule(staged: DataFrame) -> DataFrame:
    """Fill missing text values in the staged schedule with `No Data`."""
    filled_columns = {
        name: or_placeholder(F.col(name))
        for name in ("home_team", "away_team", *schema.VENUE_AND_TYPE)
    }
    return _select_spec_columns(
        schema.CLEAN_SCHEDULE, staged.withColumns(filled_columns)
    )


def clean_teams(staged: DataFrame) -> DataFrame:
    """Rename the team file's four columns to match the cleaned schema."""
    column_mapping = dict(
        zip(team_file.COLUMNS, ("team_name", "team_abv", "conference", "division"))
    )
    return _select_spec_columns(
        schema.CLEAN_TEAMS, staged.withColumnsRenamed(column_mapping)
    )


def clean_rosters(staged: DataFrame) -> DataFrame:
    """Fill in placeholders, parse weight and experience, and set `did_play` for players with a jersey number."""
    cleaned_columns = {
        **{
            name: or_placeholder(F.col(name))
            for name in ("team", "jersey", "player", "pos", "height")
        },
        "college": or_placeholder(F.col("college"), "No College"),
        "weight": clean_weight(F.col("weight")),
        "nationality": clean_nationality(F.col("nationality")),
        "experience": clean_experience(F.col("experience")),
        "did_play": is_present(F.col("jersey")),
    }
    return _select_spec_columns(
        schema.CLEAN_ROSTERS, staged.withColumns(cleaned_columns)
    )


def clean_shots(staged: DataFrame) -> DataFrame:
    """Parse the shots that have a quarter. Malformed values become null, with their raw text kept in `unreadable`."""
    parsers = {
        "x_pos": ("x", strip_to_number),
        "y_pos": ("y", strip_to_number),
        "distance": ("distance_text", strip_to_number),
        "clock": ("time_remaining", game_clock),
        "made": ("make_miss", shot_made),
    }
    parsed = (
        staged.filter("quarter_no IS NOT NULL")
        .withColumnRenamed("distance", "distance_text")
        .withColumns(
            {name: parser(F.col(source)) for name, (source, parser) in parsers.items()}
        )
    )
    errors = [
        F.when(F.isnull(name), F.concat(F.lit(f"{name}="), source))
        for name, (source, _) in parsers.items()
    ]
    derived_columns = {
        "clock_seconds": clock_to_rounded_seconds(F.col("clock")),
        "unreadable": F.when(
            F.coalesce(*errors).isNotNull(), F.concat_ws("; ", *errors)
        ),
    }
    return _select_spec_columns(schema.CLEAN_SHOTS, parsed.withColumns(derived_columns))


def clean_plays(staged: DataFrame) -> DataFrame:
    """Parse the game clock of staged plays."""
    return _select_spec_columns(
        schema.CLEAN_PLAYS,
        staged.withColumn("clock", game_clock(F.col("time_remaining"))),
    )


_CLEANING_STEPS = {
    "schedule": (clean_schedule, schema.CLEAN_SCHEDULE),
    "teams": (clean_teams, schema.CLEAN_TEAMS),
    "rosters": (clean_rosters, schema.CLEAN_ROSTERS),
    "shots": (clean_shots, schema.CLEAN_SHOTS),
    "plays": (clean_plays, schema.CLEAN_PLAYS),
}


def clean(staged: Layer) -> Layer:
    """Clean all four tables without writing them."""
    schedule, teams, rosters, shots = staged
    return Layer(
        clean_schedule(schedule),
        clean_teams(teams),
        clean_rosters(rosters),
        clean_shots(shots),
    )


def read_archived_staging(landing_zone: Landed) -> Layer:
    """Read the output of earlier staging runs and the team file from the landing zone."""
    return Layer(
        landing_zone.read("staged_schedule"),
        team_file.parse_team_records(landing_zone.read("team_lines")),
        landing_zone.read("staged_rosters"),
        landing_zone.read("staged_shots"),
    )


def read_archived_shots(landing_zone: Landed) -> DataFrame:
    """Read and clean the shots from earlier staging runs without writing them."""
    return clean_shots(landing_zone.read("staged_shots"))


@dataclass(frozen=True)
class Transform:
    """Loader for a storage area's cleaned tables. With `plain_scans`, file scans get ids without a scratch copy."""

    area: Area
    plain_scans: bool = False

    def run(self, staged: Layer) -> dict[str, int]:
        """Refresh the cleaned schedule, teams, rosters and shots, and return the number of rows written to each."""
        load_tasks = (
            partial(self.load, name, df) for name, df in staged._asdict().items()
        )
        return dict(zip(staged._fields, run_concurrently(self.area.spark, *load_tasks)))

    def load(self, table_name: str, staged: DataFrame) -> int:
        """Overwrite a cleaned table and return the row count. Ids restart at 1. An empty result keeps existing rows."""
        clean_fn, spec = _CLEANING_STEPS[table_name]
        table = self.area.table(spec)
        cleaned = clean_fn(staged)
        if spec.id_column is None:
            return table.replace(cleaned)
        if self.plain_scans and staged.inputFiles():
            return table.replace(assign_ids_from_scan(cleaned, spec.id_column))
        with Scratch(self.area.spark) as scratch:
            return table.replace(
                assign_dense_ids(scratch.save(cleaned), spec.id_column)
            )

    def stored(self) -> Layer:
        return Layer.stored_in(self.area)


def refresh_from_sql(
    target: Table,
    sql: str,
    args: Mapping[str, object] | None = None,
    **inputs: DataFrame,
) -> int:
    """Overwrite `target` with the result of a SQL query and return the row count.

    The SQL runs verbatim. `inputs` are registered as temporary views for this call only, and `args` bind to `:name`
    parameters. Result columns are matched to the target schema by name, ignoring case and order. If the query fails
    or returns no rows, the table is left unchanged.
    """
    with ExitStack() as stack:
        for view_name, df in inputs.items():
            df.createTempView(view_name)
            stack.callback(target.spark.catalog.dropTempView, view_name)
        result = target.spark.sql(sql, dict(args or {}))
    unknown_columns = {name.lower() for name in result.columns} - {
        name.lower() for name in target.schema.names
    }
    if unknown_columns:
        raise ValueError(
            f"table {target.spec.name} has no columns {sorted(unknown_columns)}"
        )
    return target.replace(result)
