"""Generate copies of the landed tables with many more edge-case rows. All corruption is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtmart.sources.landed import SCHEMAS

NON_NULLABLE_COLUMNS = {"fetched_at", "loaded_at", "load_id", "name_kind", "team_code"}
TABLES_WITH_DUPLICATE_IDS = {"name_requests", "staged_plays"}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NaN",
    "No Data",
    "nan",
    "-0.0 ft",
    "1e9",
    "59.5",
    "0:59.5",
    "R",
    "İß Σ",
    "𝒜l 김",
    'a;"b',
]
EDGE_CASE_STRINGS += ["x" * 300]
EDGE_CASE_CELLS = [
    "",
    "&nbsp;",
    "Career",
    "Reserves",
    "Totals",
    "Opponent",
    "Playoffs",
    "Rk",
    "Player",
    "Team",
    "Value",
]
EDGE_CASE_CELLS += [
    "2nd OT",
    "OT",
    "@",
    "1,234",
    "3.0",
    "NaN",
    "99999999999",
    "7-5",
    "Ž",
    "Round 3",
    "(",
    "Out () -",
]
EDGE_CASE_CELLS += ["2025-02-30", "Tm", "FG"]


def _corrupt_html(html: str, rng: random.Random) -> str:
    def mutate_cell(match: re.Match) -> str:
        return (
            match[1] + rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.03 else match[0]
        )

    def mutate_row(match: re.Match) -> str:
        return rng.choices(
            [match[0], "", match[0] * 2, "<tr></tr>"], weights=[94, 2, 3, 1]
        )[0]

    return re.sub(
        r"(?m)^<tr.*\n",
        mutate_row,
        re.sub(r"(?i)(<t[dh]\b[^>]*>)[^<]*", mutate_cell, html),
    )


def _corrupt_row(
    table_name: str, row: dict, source_rows: list[dict], rng: random.Random
) -> dict:
    """Return a copy with a few values nulled, malformed, or taken from another row to create key and timestamp ties."""
    id_column, *columns = row
    corrupted_row = {id_column: row[id_column]}
    for column in columns:
        value, rand = row[column], rng.random()
        if rand < 0.02:
            value = rng.choice(source_rows)[column]
        elif (
            rand < 0.04
            and column not in NON_NULLABLE_COLUMNS
            and (table_name, column) != ("schedule_feeds", "site")
        ):
            value = (
                rng.choice(EDGE_CASE_STRINGS)
                if isinstance(value, str) and (rand < 0.03 or column == "url")
                else None
            )
        elif column == "html" and value and rand > 0.5:
            value = _corrupt_html(value, rng)
        corrupted_row[column] = value
    return corrupted_row


def roughen(source: Path, target: Path, seed: int = 7) -> Path:
    """Write a corrupted copy of every landed table. As in the source data, only exact duplicates share an ID."""
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(source / f"{table_name}.parquet")
        source_rows, id_column = table.to_pylist(), table.column_names[0]
        sampled_rows = (
            []
            if table_name == "team_names"
            else rng.sample(source_rows, len(source_rows) // 8)
        )
        rekeyed_rows = [
            {**row, id_column: -i} for i, row in enumerate(sampled_rows, start=1)
        ]
        rows_by_id = {
            row[id_column]: _corrupt_row(table_name, row, source_rows, rng)
            for row in source_rows + rekeyed_rows
        }
        rows = list(rows_by_id.values())
        if table_name in TABLES_WITH_DUPLICATE_IDS:
            rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{table_name}.parquet"
        )
    return target


def empty(source: Path, target: Path) -> Path:
    """Write an empty copy of every landed table, preserving its schema."""
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source / f"{table_name}.parquet").empty_table(),
            target / f"{table_name}.parquet",
        )
    return target
