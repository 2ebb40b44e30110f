"""Full refresh of all page datasets in a storage area."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.datasets import (
    all_stars,
    boxes,
    charts,
    league,
    players,
    plays,
    seasons,
    teams,
)
from courtmart.datasets.extracts import ExtractResult
from courtmart.pages.fetches import snapshot
from courtmart.session import run_concurrently
from courtmart.sources.landed import Landed
from courtmart.storage.tables import Area

REJECTS = "dataset_rejects"


def refresh_datasets(area: Area, landing_zone: Landed, last_year: int) -> DataFrame:
    """Overwrite every dataset in `area` and return the `row_count` and `sources` of each written table.

    All datasets share one snapshot of the current pages. Input rejected by one dataset is written to `dataset_rejects`
    and remains available to the others. Each table is replaced atomically, so an interrupted run is safe to rerun.
    """

    def refresh_dataset(name: str, builder: Callable[[], ExtractResult]) -> DataFrame:
        rows, rejects = builder()
        area.keep(name, rows)
        return rejects.withColumn("dataset", F.lit(name))

    with snapshot(landing_zone.read("site_pages")) as pages:
        builders = _get_dataset_builders(pages, landing_zone, last_year)
        rejects = run_concurrently(
            area.spark, *(partial(refresh_dataset, *item) for item in builders.items())
        )
        area.keep(REJECTS, reduce(DataFrame.union, rejects))
    return reduce(
        DataFrame.union,
        (_summarize_dataset(name, area.read(name)) for name in builders),
    )


def _get_dataset_builders(
    pages: DataFrame, landing_zone: Landed, last_year: int
) -> dict[str, Callable[[], ExtractResult]]:
    team_pages = teams.parse_team_pages(pages)
    team_names = landing_zone.read("team_names")
    return {
        "rosters": partial(teams.rosters, team_pages),
        "shot_charts": partial(charts.shot_charts, pages),
        "play_by_play": partial(plays.play_by_play, pages),
        "box_scores": partial(boxes.box_scores, pages),
        "team_stats": partial(teams.team_stats, team_pages),
        "opponent_stats": partial(teams.opponent_stats, team_pages),
        "team_misc": partial(teams.team_misc, team_pages),
        "roster_stats": partial(teams.roster_stats, team_pages),
        "team_ratings": partial(league.team_ratings, pages, team_names),
        "player_stats": partial(players.player_stats, pages),
        "game_logs": partial(players.game_logs, pages),
        "player_splits": partial(players.player_splits, pages),
        "all_star_box_scores": partial(
            all_stars.box_scores, pages, landing_zone.read("name_catalog"), last_year
        ),
        "draft_classes": partial(league.draft_classes, pages),
        "injury_report": partial(league.injury_report, pages, team_names),
        "season_schedule": partial(seasons.season_schedule, pages),
        "standings": partial(league.standings, pages),
    }


def _summarize_dataset(name: str, df: DataFrame) -> DataFrame:
    """Count rows and distinct sources. A source is a page, or a (site, season) pair for datasets that combine pages."""
    source_keys = ["page_id"] if "page_id" in df.columns else ["site", "season"]
    return df.select(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(*source_keys).alias("sources"),
    )
