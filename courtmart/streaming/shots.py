"""Streaming jobs that parse shot chart pages, load the shot fact table and aggregate weekly totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.datasets.charts import SHOT_COLUMNS, parse_charts, shots_in_row
from courtmart.functions import urls
from courtmart.functions.dates import week_start
from courtmart.operators.columns import conform_to_schema
from courtmart.operators.joins import prefilter_by_digest
from courtmart.operators.winners import is_first, last_per_key, apply_per_key
from courtmart.pages.fetches import filter_successful_fetches, repartition_by_page_id
from courtmart.plans.schema import (
    FACT_SHOTS,
    GAME,
    GAME_COLUMNS,
    MARKER_COLUMNS,
    SHOT_ARRIVAL_ORDER,
    SHOT_KEY,
    by_month,
    by_season,
)
from courtmart.plans.transform import clean_shots
from courtmart.plans.warehouse import Warehouse
from courtmart.reports.measures import makes, points, sum_columns
from courtmart.scratch import checkpoint_eagerly
from courtmart.session import run_concurrently
from courtmart.storage.merge import earlier, insert_if_absent, later, upsert
from courtmart.storage.tables import Table, TableSpec
from courtmart.streaming.job import StreamJob

CHARTS = TableSpec(
    "chart_shots",
    "url string, page_id bigint, fetched_at timestamp_ntz, game_date date, "
    f"shots array<struct<marker_no int, {MARKER_COLUMNS}>>",
    key=("url",),
    period=by_month("game_date"),
)
UNMATCHED_STREAMED_SHOTS = TableSpec(
    "unmatched_streamed_shots",
    f"row_id bigint, {GAME_COLUMNS}, player_team string, player string, "
    "no_match boolean, no_player boolean, no_team boolean, no_time boolean",
    key=("row_id",),
    period=by_season("game_date"),
)
SEEN_SHOTS = TableSpec(
    "seen_shots",
    f"{GAME_COLUMNS}, player string, quarter_no int, clock decimal(5,1), x_pos double, y_pos double, "
    "loaded_at timestamp_ntz, row_id bigint, week_start date, player_team string, shot_value int, made boolean",
    key=(*SHOT_KEY, "player_team"),
    period=by_month("week_start"),
    bucket_by=GAME,
)
_TEAM_WEEK_KEY = ("week_start", "player_team")
_TOTALS_COLUMNS = (
    "week_start date, player_team string, attempts bigint, makes bigint, points bigint"
)
GAME_TOTALS = TableSpec(
    "game_team_shooting",
    f"{GAME_COLUMNS}, {_TOTALS_COLUMNS}",
    key=(*GAME, "player_team"),
    period=by_season("week_start"),
    bucket_by=_TEAM_WEEK_KEY,
)
WEEKLY_TOTALS = TableSpec(
    "weekly_team_shooting",
    _TOTALS_COLUMNS,
    key=_TEAM_WEEK_KEY,
    period=by_season("week_start"),
)


class ChartShots(StreamJob):
    """Maintains the parseable shots from the latest version of each chart page.

    A page's shots are stored as an array in one row, so a newer version replaces them all, even if it has no shots.
    """

    name = "chart_shots"
    source = "site_pages"

    def merge(self, batch: DataFrame) -> None:
        version_cols = ["fetched_at", "page_id"]
        charts = parse_charts(
            repartition_by_page_id(
                last_per_key(
                    filter_successful_fetches(batch, urls.SHOT_CHART),
                    ["url"],
                    version_cols,
                )
            )
        )
        shots = F.filter(shots_in_row(), lambda shot: shot["quarter_no"].isNotNull())
        charts = charts.withColumns(
            {"game_date": urls.SHOT_CHART.date(F.col("url")), "shots": shots}
        )
        upsert(self.area.table(CHARTS), charts, later(*version_cols), rules=())

    def result(self) -> DataFrame:
        shots = self.area.table(CHARTS).read().select("*", F.inline("shots"))
        return shots.select("page_id", "marker_no", "url", "game_date", *SHOT_COLUMNS)


class FactFeed(StreamJob):
    """Loads the shot fact table and time dimension in `area`. The other dimensions must already be loaded.

    Deduplication keeps a shot's earliest record. If that arrives late, it replaces the existing row and reuses its id.
    """

    name = "fact_feed"
    source = "staged_shots"

    def merge(self, batch: DataFrame) -> None:
        warehouse = Warehouse(self.area)
        shots = clean_shots(batch)
        warehouse.load_times(shots)
        fact = self.area.table(FACT_SHOTS)
        rules = warehouse.fact_rules()
        with warehouse.keyed(shots) as (matched, unmatched):
            run_concurrently(
                self.area.spark,
                lambda: upsert(
                    fact,
                    matched,
                    earlier(*SHOT_ARRIVAL_ORDER),
                    first_by=SHOT_ARRIVAL_ORDER,
                    rules=rules,
                ),
                lambda: insert_if_absent(
                    self.area.table(UNMATCHED_STREAMED_SHOTS), unmatched, rules=()
                ),
            )

    def result(self) -> DataFrame:
        return Warehouse(self.area).star().shots


class WeeklyShooting(StreamJob):
    """Maintains shooting totals per team and game week, counting only the earliest record of each shot.

    Each micro-batch re-aggregates only the affected games and team-weeks. Totals are recomputed rather than
    incremented, so replays are idempotent.
    """

    name = "weekly_shooting"
    source = "staged_shots"

    def merge(self, batch: DataFrame) -> None:
        arrival_order = ["loaded_at", "row_id"]
        shots = clean_shots(batch.filter("game_date IS NOT NULL"))
        shots = shots.withColumn("week_start", week_start(F.col("game_date")))
        state, game_totals, weekly_totals = map(
            self.area.table, (SEEN_SHOTS, GAME_TOTALS, WEEKLY_TOTALS)
        )
        # Keep the earliest record per shot and team, so the old team is also recomputed when a shot is reattributed.
        upsert(state, shots, earlier(*arrival_order), first_by=arrival_order, rules=())

        def flag_earliest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            return df.withColumn("counts", is_first(keys, arrival_order))

        flagged = apply_per_key(
            _read_affected_groups(state, shots, GAME),
            SHOT_KEY,
            flag_earliest,
            related=GAME,
        )
        flagged = flagged.withColumn("made", F.col("counts") & F.col("made"))
        by_game = flagged.filter("player_team IS NOT NULL").groupBy(
            *GAME, *_TEAM_WEEK_KEY
        )
        game_updates = checkpoint_eagerly(
            by_game.agg(F.count_if("counts").alias("attempts"), makes(), points())
        )
        upsert(game_totals, game_updates, rules=())

        by_week = _read_affected_groups(
            game_totals, game_updates, _TEAM_WEEK_KEY
        ).groupBy(*_TEAM_WEEK_KEY)
        upsert(
            weekly_totals,
            by_week.agg(*sum_columns("attempts", "makes", "points")),
            rules=(),
        )

    def result(self) -> DataFrame:
        return self.area.table(WEEKLY_TOTALS).read().filter("attempts > 0")


def _read_affected_groups(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read complete groups from `table`, including at least those in `df`. `keys` must determine the partition."""
    digest = F.xxhash64(*keys)
    groups = conform_to_schema(df, table.schema).select(
        digest.alias("digest"), table.partition().alias("partition")
    )
    groups = checkpoint_eagerly(groups.distinct())
    partitions = groups.agg(F.collect_set("partition")).first()[0]
    return prefilter_by_digest(groups.select("digest"), digest, table.read(partitions))[
        0
    ]
