"""Pipeline orchestration and restart simulation for interrupted loads."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtmart.plans.schema import FACT_SHOTS, QUARANTINED_SHOTS, Layer, LoadCount
from courtmart.plans.staging import Staging
from courtmart.plans.transform import Transform, clean
from courtmart.plans.warehouse import TABLES, Warehouse
from courtmart.session import run_concurrently
from courtmart.sources import files
from courtmart.sources.landed import Landed
from courtmart.storage.tables import Area

log = logging.getLogger(__name__)

RUN_REPORT_TABLE = "run_report"
# Maps each warehouse table to its cleaned source table. The zone dimension is static and has no source.
_SOURCE_BY_TARGET = {
    "dim_team": "teams",
    "dim_match": "schedule",
    "dim_time": "shots",
    "dim_player": "rosters",
    "fact_shots": "shots",
}


def count_table_rows(tables: Mapping[str, DataFrame], count_column: str) -> DataFrame:
    """Return one row per table, with its `table_name` and its row count in `count_column`."""
    counts = (
        df.select(F.lit(table).alias("table_name"), F.count("*").alias(count_column))
        for table, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


@dataclass(frozen=True)
class Mart:
    """A three-layer data mart. Each layer has its own directory and reads only the previous layer's stored output."""

    area: Area

    @property
    def staging(self) -> Staging:
        return Staging(self.area.child("staging"))

    @property
    def transform(self) -> Transform:
        return Transform(self.area.child("transform"), plain_scans=True)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.area.child("warehouse"))

    def run(
        self, landed: Landed, season: int, max_games: int | None = None
    ) -> DataFrame:
        """Run all layers on the landed input and return the run report. Safe to rerun after an interruption."""
        return self.report(
            staging=self.staging.run(landed, season, max_games),
            transform=self.run_transform(),
            warehouse=self.run_warehouse(),
        )

    def run_transform(self, staged: Layer | None = None) -> list[LoadCount]:
        """Clean the stored staging tables, or `staged` if given, which must be plain scans (e.g. of an archive)."""
        return self._counted(self.transform, staged or self.staging.stored())

    def run_warehouse(self) -> list[LoadCount]:
        return self._counted(self.warehouse, self.transform.stored())

    def run_plays(
        self, landed: Landed, max_games: int | None = None
    ) -> list[LoadCount]:
        """Stage and clean the plays for the stored schedule. The star schema does not depend on them."""
        load_count = self.staging.load_plays(landed.read("site_pages"), max_games)
        self.transform.load("plays", self.staging.area.read("plays"))
        return [load_count]

    def run_files(
        self, feeds_path: str, team_file: str, team_names: DataFrame
    ) -> DataFrame:
        """Load raw schedule feeds and a team file into the match and team dimensions, and return the run report."""
        spark = self.area.spark
        staging = self.staging
        transform = self.transform
        warehouse = self.warehouse

        def load_matches() -> tuple[LoadCount, int]:
            load_count = staging.load_schedule(
                files.schedule_feeds(spark, feeds_path), team_names
            )
            transform.load("schedule", staging.stored_schedule())
            return load_count, warehouse.load_matches(transform.area.read("schedule"))

        def load_teams() -> tuple[LoadCount, int]:
            load_count = staging.load_teams(files.team_lines(spark, team_file))
            transform.load("teams", staging.area.read("teams"))
            return load_count, warehouse.load_teams(transform.area.read("teams"))

        (schedule_load, match_count), (team_load, team_count) = run_concurrently(
            spark, load_matches, load_teams
        )
        warehouse_counts = [
            LoadCount("dim_match", schedule_load.rows_written, match_count),
            LoadCount("dim_team", team_load.rows_written, team_count),
        ]
        return self.report(
            staging=[schedule_load, team_load], warehouse=warehouse_counts
        )

    def report(self, **counts_by_layer: list[LoadCount]) -> DataFrame:
        """Log each load and write its counts of rows read, removed and inserted and inputs skipped to `run_report`."""
        columns = (
            "layer",
            "table_name",
            "rows_read",
            "rows_removed",
            "rows_inserted",
            "inputs_skipped",
        )
        records = [
            dict(
                zip(
                    columns,
                    (
                        layer,
                        table,
                        rows_read,
                        rows_read - rows_written,
                        rows_written,
                        inputs_skipped,
                    ),
                )
            )
            for layer, counts in counts_by_layer.items()
            for table, rows_read, rows_written, inputs_skipped in counts
        ]
        for record in records:
            log.info(
                "%(layer)s.%(table_name)s: read %(rows_read)d, inserted %(rows_inserted)d",
                record,
            )
        self.area.keep(
            RUN_REPORT_TABLE,
            self.area.spark.createDataFrame(pa.Table.from_pylist(records)).coalesce(1),
        )
        return self.area.read(RUN_REPORT_TABLE)

    def _counted(self, layer: Transform | Warehouse, inputs: Layer) -> list[LoadCount]:
        read_counts, written_counts = run_concurrently(
            self.area.spark,
            lambda: dict(count_table_rows(inputs._asdict(), "rows").collect()),
            lambda: layer.run(inputs),
        )
        return [
            LoadCount(
                name, read_counts.get(_SOURCE_BY_TARGET.get(name, name), count), count
            )
            for name, count in written_counts.items()
        ]


def simulate_restart(
    warehouse: Warehouse, staged: Layer, cutoff: datetime.date
) -> DataFrame:
    """Load a warehouse three times with overlapping input, and report `rows_inserted` and `rows_after` per run.

    Run 1 loads rows staged before `cutoff`. Run 2 loads all rows, but is interrupted after the dimension loads and
    restarted. Run 3 repeats the load to check idempotency and should insert nothing.
    """
    before_cutoff = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    backlog = Layer(
        staged.schedule.filter(before_cutoff),
        staged.teams,
        staged.rosters.filter(before_cutoff),
        staged.shots.filter(before_cutoff),
    )
    full_input = clean(staged)
    row_count_dfs = []
    for run_no, cleaned in enumerate((clean(backlog), full_input, full_input), start=1):
        if run_no == 2:
            warehouse.load_dimensions(cleaned)
        warehouse.run(cleaned)
        # Each read is pinned to the current table version's files, so later runs do not change these counts.
        snapshots = {spec.name: warehouse.read(spec) for spec in TABLES}
        row_count_dfs.append(
            count_table_rows(snapshots, "rows_after").withColumn(
                "run_no", F.lit(run_no)
            )
        )
    rows_before = F.lag("rows_after", default=0).over(
        Window.partitionBy("table_name").orderBy("run_no")
    )
    rows_inserted = (F.col("rows_after") - rows_before).alias("rows_inserted")
    return reduce(DataFrame.union, row_count_dfs).select(
        "run_no", "table_name", rows_inserted, "rows_after"
    )


def load_deliveries(
    warehouse: Warehouse, staged: Layer, start_dates: Sequence[datetime.date]
) -> DataFrame:
    """Load staged data in disjoint batches split at `start_dates`, and return each quarantined shot's outcome.

    A shot is quarantined in `held_run` and matched in `released_run`. Its `outcome` is `held` until it is released,
    then `inserted`, or `duplicate` if the fact table contains another copy.
    """
    start_flags = (
        (F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz")).cast("int")
        for start in start_dates
    )
    batch_no = sum(start_flags, F.lit(1))
    num_runs = len(start_dates) + 1
    quarantine_snapshots = []
    for run_no in range(1, num_runs + 1):
        batch_tables = {
            name: df.filter(batch_no == run_no)
            for name, df in staged._asdict().items()
            if name != "teams"
        }
        warehouse.run(
            clean(Layer(teams=staged.teams.filter(F.lit(run_no == 1)), **batch_tables))
        )
        quarantine_snapshots.append(
            warehouse.read(QUARANTINED_SHOTS).withColumn("run_no", F.lit(run_no))
        )

    quarantine_history = reduce(DataFrame.union, quarantine_snapshots).groupBy(
        "row_id", "game_date", "player"
    )
    released_run = F.when(F.max("run_no") < num_runs, F.max("run_no") + 1)
    quarantine_history = quarantine_history.agg(
        F.min("run_no").alias("held_run"), released_run.alias("released_run")
    )
    outcome = (
        F.when(F.isnull("released_run"), "held")
        .when(F.isnull("fact_id"), "duplicate")
        .otherwise("inserted")
    )
    facts = warehouse.read(FACT_SHOTS).select("row_id", "fact_id")
    return (
        quarantine_history.join(facts, "row_id", "left")
        .withColumn("outcome", outcome)
        .drop("fact_id")
    )
