"""Staging layer: load raw feeds, team lines and pages into text tables. Invalid inputs are recorded and skipped."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtmart.datasets.charts import chart_shots, parse_charts
from courtmart.datasets.extracts import ExtractResult
from courtmart.datasets.plays import extract_plays, parse_plays
from courtmart.datasets.schedules import get_latest_schedule
from courtmart.datasets.teams import rosters
from courtmart.functions import urls
from courtmart.matching.games import missing_page_reason, with_game_page
from courtmart.matching.teams import get_active_teams
from courtmart.pages.fetches import (
    filter_successful_fetches,
    filter_link_targets,
    join_page_content,
    snapshot,
)
from courtmart.plans import schema
from courtmart.plans.schema import GAME, Layer, LoadCount
from courtmart.scratch import checkpoint_eagerly
from courtmart.session import run_concurrently
from courtmart.sources import feeds, team_file
from courtmart.sources.landed import Landed
from courtmart.storage.tables import Area, TableSpec

log = logging.getLogger(__name__)


def select_first_games(schedule: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` distinct game keys without nulls, by date and teams, with a 1-based `game_no`."""
    first_games = schedule.select(*GAME).dropna().distinct().orderBy(*GAME).limit(limit)
    return first_games.select(
        F.row_number().over(Window.orderBy(*GAME)).alias("game_no"), *GAME
    )


def _extract_game_pages(
    schedule: DataFrame,
    fetches: DataFrame,
    page_kind: urls.PageKind,
    parse_pages: Callable[[DataFrame], DataFrame],
    has_content: Column,
) -> ExtractResult:
    """Return the parsed game page for each schedule row, and the distinct games without a usable page as rejects.

    Games are joined to pages before parsing, so unmatched pages are never parsed and parsed pages are never shuffled.
    """
    games = schedule.groupBy("site", *GAME).agg(F.count("*").alias("listings"))
    game_page_ids = checkpoint_eagerly(with_game_page(games, fetches, page_kind))
    pages = checkpoint_eagerly(
        parse_pages(
            join_page_content(
                filter_link_targets(fetches, page_kind),
                game_page_ids.filter("page_id IS NOT NULL"),
            )
        )
    )
    unmatched = game_page_ids.filter("page_id IS NULL").select(
        "site", *GAME, missing_page_reason().alias("reason")
    )
    empty_pages = pages.filter(~has_content).select(
        "site", *GAME, F.lit("no_content").alias("reason")
    )
    listing_pages = pages.filter(has_content).withColumn(
        "listing_no", F.explode(F.sequence(F.lit(1), "listings"))
    )
    return ExtractResult(listing_pages, unmatched.union(empty_pages))


def extract_scheduled_shots(schedule: DataFrame, fetches: DataFrame) -> ExtractResult:
    """Extract both teams' shot markers for each schedule row. A chart must have a court for each team."""
    home = F.col("home_team")
    away = F.col("away_team")
    has_both_courts = F.array_contains("chart_teams", home) & F.array_contains(
        "chart_teams", away
    )
    charts, rejects = _extract_game_pages(
        schedule, fetches, urls.SHOT_CHART, parse_charts, has_both_courts
    )
    return ExtractResult(
        chart_shots(charts).filter(F.col("player_team").isin(home, away)), rejects
    )


def extract_scheduled_plays(schedule: DataFrame, fetches: DataFrame) -> ExtractResult:
    """Extract each schedule row's plays with the acting `team`. Overtime periods continue the quarter numbering."""
    pages, rejects = _extract_game_pages(
        schedule, fetches, urls.PLAYS, parse_plays, F.size("tables") > 0
    )
    team = F.when(F.col("home_action").isNull(), F.col("away_team")).otherwise(
        F.col("home_team")
    )
    return ExtractResult(
        extract_plays(pages).withColumns(
            {"team": team, "quarter_no": F.col("period_no")}
        ),
        rejects,
    )


def extract_active_rosters(
    fetches: DataFrame, team_names: DataFrame, season: int
) -> ExtractResult:
    """Extract each active team's roster for `season`. Teams without one are returned as rejects, keyed by `team`."""
    fetches = filter_successful_fetches(fetches, urls.TEAM).filter(
        F.col("url").endswith(f"/{season:04d}.html")
    )
    active_teams = get_active_teams(team_names)
    players = rosters(fetches).rows
    fetched = fetches.select(
        urls.TEAM.part(F.col("url"), "team").alias("team"),
        F.lit("no_content").alias("reason"),
    )
    rejects = active_teams.join(players.select("team"), "team", "left_anti").join(
        fetched.distinct(), "team", "left"
    )
    return ExtractResult(
        players.join(active_teams, "team", "left_semi"),
        rejects.fillna({"reason": "no_page"}),
    )


def find_skipped_inputs(
    schedule: DataFrame, fetches: DataFrame, team_names: DataFrame, season: int
) -> DataFrame:
    """Return the games and teams that staging skips, each with its `input_kind` and `reason`."""
    games, teams = run_concurrently(
        fetches.sparkSession,
        lambda: extract_scheduled_shots(schedule, fetches).rejects.withColumn(
            "input_kind", F.lit("game")
        ),
        lambda: extract_active_rosters(fetches, team_names, season).rejects.withColumn(
            "input_kind", F.lit("roster")
        ),
    )
    return games.unionByName(teams, allowMissingColumns=True).select(
        "input_kind", "site", *GAME, "team", "reason"
    )


@dataclass(frozen=True)
class Staging:
    """Loader for a storage area's staging tables. Each load overwrites its table and `<table>_rejects`."""

    area: Area

    def run(
        self, landing_zone: Landed, season: int, max_games: int | None = None
    ) -> list[LoadCount]:
        """Refresh the schedule, teams, rosters and shots, scanning the raw pages only once."""
        fetches, team_names, schedule_feeds = map(
            landing_zone.read, ("site_pages", "team_names", "schedule_feeds")
        )
        url = F.col("url")
        relevant_fetches = fetches.filter(
            ~urls.TEAM.matches(url) | (urls.TEAM.year(url) == season)
        )
        with ExitStack() as stack:
            schedule_counts, team_counts, pages = run_concurrently(
                self.area.spark,
                lambda: self.load_schedule(schedule_feeds, team_names),
                lambda: self.load_teams(landing_zone.read("team_lines")),
                lambda: stack.enter_context(
                    snapshot(
                        relevant_fetches, urls.DAY_INDEX, urls.SHOT_CHART, urls.TEAM
                    )
                ),
            )
            roster_counts, shot_counts = run_concurrently(
                self.area.spark,
                lambda: self.load_rosters(pages, team_names, season),
                lambda: self.load_shots(pages, max_games),
            )
        return [schedule_counts, team_counts, roster_counts, shot_counts]

    def stored(self) -> Layer:
        """Read the staging tables as input for the transform layer."""
        return Layer(self.stored_schedule(), *map(self.area.read, Layer._fields[1:]))

    def stored_schedule(self) -> DataFrame:
        """Read the staged schedule, treating each site's feed as one load."""
        return self.area.read("schedule").withColumnRenamed("feed_id", "load_id")

    def load_schedule(
        self, schedule_feeds: DataFrame, team_names: DataFrame
    ) -> LoadCount:
        """Stage each site's latest usable feed. All its listings count as read; unusable feeds count as skipped."""
        parsed = checkpoint_eagerly(feeds.parse_feeds(schedule_feeds))
        is_usable = F.size("games") > 0
        latest_listings = F.max_by(
            "listings", F.when(is_usable, F.struct("fetched_at", "feed_id"))
        )
        site_counts = parsed.groupBy("site").agg(
            latest_listings.alias("read"), F.count_if(~is_usable).alias("skipped")
        )
        games = get_latest_schedule(parsed, team_names)
        rejects = feeds.get_rejected_listings(parsed)
        (written_count, _), (read_count, skipped_count) = run_concurrently(
            self.area.spark,
            lambda: self._refresh(schema.STAGED_SCHEDULE, games, rejects),
            site_counts.agg(F.sum("read"), F.sum("skipped")).first,
        )
        return LoadCount("schedule", read_count or 0, written_count, skipped_count or 0)

    def load_teams(self, lines: DataFrame) -> LoadCount:
        """Stage the team file. It is the source of truth for teams, so even an empty file overwrites the table."""
        records = team_file.parse_team_records(lines)
        malformed = team_file.find_malformed_lines(lines)
        written_count, rejected_count = self._refresh(
            schema.STAGED_TEAMS, records, malformed, even_if_empty=True
        )
        return LoadCount("teams", written_count + rejected_count, written_count)

    def load_rosters(
        self, fetches: DataFrame, team_names: DataFrame, season: int
    ) -> LoadCount:
        written_count, skipped_count = self._refresh(
            schema.STAGED_ROSTERS, *extract_active_rosters(fetches, team_names, season)
        )
        return LoadCount("rosters", written_count, written_count, skipped_count)

    def load_shots(self, fetches: DataFrame, max_games: int | None = None) -> LoadCount:
        """Stage the stored schedule's shots, rejecting unparsed markers. Skipped games go to `shot_games_rejects`."""
        markers, skipped_games = extract_scheduled_shots(
            self._games(max_games), fetches
        )
        # Tooltip parsing is all-or-nothing: quarter, value, player and outcome are either all set or all null.
        is_parsed = F.col("quarter_no").isNotNull()
        reason = F.lit("unread_tip").alias("reason")
        rejects = markers.filter(~is_parsed).select(
            "page_id", "marker_no", *GAME, "marker.tip", reason
        )
        (written_count, rejected_count), skipped_count = run_concurrently(
            self.area.spark,
            lambda: self._refresh(
                schema.STAGED_SHOTS, markers.filter(is_parsed), rejects
            ),
            lambda: self.area.keep("shot_games_rejects", skipped_games),
        )
        return LoadCount(
            "shots", written_count + rejected_count, written_count, skipped_count
        )

    def load_plays(self, fetches: DataFrame, max_games: int | None = None) -> LoadCount:
        """Stage the stored schedule's plays."""
        written_count, skipped_count = self._refresh(
            schema.STAGED_PLAYS,
            *extract_scheduled_plays(self._games(max_games), fetches),
        )
        return LoadCount("plays", written_count, written_count, skipped_count)

    def _games(self, max_games: int | None) -> DataFrame:
        schedule = self.area.table(schema.STAGED_SCHEDULE).read()
        if max_games is None:
            return schedule
        return schedule.join(
            select_first_games(schedule, max_games), list(GAME), "left_semi"
        )

    def _refresh(
        self,
        spec: TableSpec,
        df: DataFrame,
        rejects: DataFrame,
        even_if_empty: bool = False,
    ) -> list[int]:
        written_count, rejected_count = run_concurrently(
            self.area.spark,
            lambda: self.area.table(spec).replace(df, even_if_empty=even_if_empty),
            lambda: self.area.keep(f"{spec.name}_rejects", rejects),
        )
        log.info(
            "staged %d rows into %s and rejected %d inputs",
            written_count,
            spec.name,
            rejected_count,
        )
        return [written_count, rejected_count]
