"""Statistics in long format. Columns vary by page, so each cell is unpivoted to a row with `stat` and `stat_text`."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions.arrays import ensure_list
from courtmart.functions.text import (
    decimal_number,
    map_literal,
    whole_number,
    remove_commas,
)
from courtmart.pages.tables import cell

# Formats of per-player statistics. A table's id is its format in lower case, with a prefix for the playoffs.
FORMATS = ("PER_GAME", "TOTALS", "ADVANCED", "PER_MINUTE", "PER_POSS")
_PLAYOFF_PREFIX = "playoffs_"
# Column groups in a two-level header that contain statistics.
STAT_GROUPS = {
    "Totals": "TOTALS",
    "Shooting": "SHOOTING",
    "Per Game": "PER_GAME",
    "Advanced": "ADVANCED",
}


def resolve_options(
    requested: str | Collection[str], allowed: Collection[str]
) -> list[str]:
    """Return the `requested` options, or all `allowed` ones if empty. Raises ValueError for an unknown option."""
    requested = ensure_list(requested)
    unknown = set(requested) - set(allowed)
    if unknown:
        raise ValueError(f"unknown {sorted(unknown)}; choose from {list(allowed)}")
    return [option for option in allowed if not requested or option in requested]


def table_id_pattern(formats: Collection[str], playoffs: bool | None) -> str:
    """Build a regex for per-player table ids; `playoffs=None` matches both the regular season and the playoffs."""
    prefix = {None: f"(?:{_PLAYOFF_PREFIX})?", True: _PLAYOFF_PREFIX, False: ""}[
        playoffs
    ]
    return f"{prefix}(?:{'|'.join(resolve_options(formats, FORMATS)).lower()})"


def table_format() -> Column:
    return map_literal(
        F.replace("table_id", F.lit(_PLAYOFF_PREFIX)),
        {name.lower(): name for name in FORMATS},
    )


def is_playoff_table() -> Column:
    return F.col("table_id").startswith(_PLAYOFF_PREFIX)


def names(
    skip: Collection[str] = (),
    skip_positions: Collection[int] = (),
    rename: Mapping[str, str] | None = None,
) -> Column:
    """Map a table's headers to stat names, with null for skipped columns.

    A rename that would collide with an existing header is ignored, so the names stay unique.
    """

    def to_stat_name(header: Column, index: Column) -> Column:
        is_stat = ~header.isin(*skip) & ~index.isin(*skip_positions)
        renamed = map_literal(header, rename) if rename else header
        return F.when(
            is_stat,
            F.when(~F.array_contains("headers", renamed), renamed).otherwise(header),
        )

    return F.transform("headers", to_stat_name)


def grouped_stat_names() -> Column:
    """Return the `group` and `label` of each column in `STAT_GROUPS`; null for other columns and duplicates."""

    def to_stat_name(label: Column, index: Column) -> Column:
        group = map_literal(F.get("header_groups", index), STAT_GROUPS)
        columns = F.arrays_zip("header_groups", "labels")
        is_first = F.array_position(columns, F.get(columns, index)) == index + 1
        label = F.coalesce(label, F.get("headers", index))
        return F.when(
            group.isNotNull() & is_first,
            F.struct(group.alias("group"), label.alias("label")),
        )

    return F.transform("labels", to_stat_name)


def unpivot_stats(rows: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each body row to one row per non-null entry in its `stats` array, selecting `columns` and `stat_text`.

    The entry itself is available as the `stat` column.
    """
    exploded = rows.select(
        "*", F.posexplode_outer("stats").alias("position", "stat")
    ).filter("stat IS NOT NULL")
    return exploded.select(*columns, F.get("cells", "position").alias("stat_text"))


def _cast_stat(text: Column, dtype: type) -> Column:
    return (
        text
        if dtype is str
        else {int: whole_number, float: decimal_number}[dtype](remove_commas(text))
    )


def value(stat: str, dtype: type = str) -> Column:
    """Return a body row's named stat as `str`, `int` or `float`; null if it is missing or cannot be cast."""
    return _cast_stat(cell(stat, headers="stats"), dtype)


def pivot_stats(rows: DataFrame, **columns: tuple[str, type]) -> DataFrame:
    """Pivot a long-format dataset back to one row per table row, with a typed column for each named stat.

    `pivot_stats(rows, points=("PTS", int), fg_pct=("FG%", float), team=("TEAM", str))` matches stats by name, so pages
    with different columns share one schema. Stats that are missing or cannot be cast are null.
    """

    def get_stat_value(stat: str, dtype: type) -> Column:
        return _cast_stat(F.when(F.col("stat") == stat, F.col("stat_text")), dtype)

    group_keys = [name for name in rows.columns if name not in ("stat", "stat_text")]
    return rows.groupBy(*group_keys).agg(
        *(F.max(get_stat_value(*spec)).alias(name) for name, spec in columns.items())
    )
