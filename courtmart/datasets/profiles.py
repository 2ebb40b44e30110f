"""Team season summaries built by joining six datasets."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.datasets import league, stats
from courtmart.datasets import teams as team_pages
from courtmart.datasets.extracts import ExtractResult
from courtmart.functions import urls
from courtmart.operators.winners import first_per_key
from courtmart.pages.fetches import Only, snapshot


def team_season_summary(
    fetches: DataFrame,
    team_names: DataFrame,
    teams: str | Collection[str] = (),
    seasons: int | Collection[int] = (),
) -> ExtractResult:
    """Build one typed row per team page with the win-loss record, scoring, ratings, roster size and top scorer.

    Only pages for the given `teams` and `seasons` are parsed; an empty filter matches all. Missing values are null,
    and each reject is tagged with its `dataset`.
    """
    url = F.col("url")
    with snapshot(
        Only(teams, seasons).of(fetches), urls.TEAM, urls.RATINGS
    ) as current_pages:
        pages = team_pages.parse_team_pages(current_pages, ["TOTALS"], playoffs=False)
        league_ratings = league.team_ratings(current_pages, team_names, teams)
    extracts = {
        "team_misc": team_pages.team_misc(pages, ["TOTALS"]),
        "team_stats": team_pages.team_stats(pages, ["TOTALS"]),
        "opponent_stats": team_pages.opponent_stats(pages, ["TOTALS"]),
        "team_ratings": league_ratings,
        "rosters": team_pages.rosters(pages),
        "roster_stats": team_pages.roster_stats(pages, ["TOTALS"], playoffs=False),
    }

    def pivot_dataset(
        dataset: str, *id_columns: str, **column_specs: tuple[str, type]
    ) -> DataFrame:
        rows = extracts[dataset].rows.filter(
            F.col("stat").isin([stat for stat, _ in column_specs.values()])
        )
        return stats.pivot_stats(
            rows.select(*id_columns, "stat", "stat_text"), **column_specs
        )

    record_specs = {"wins": ("W", int), "losses": ("L", int), "pace": ("Pace", float)}
    venue_specs = {"arena": ("ARENA", str), "attendance": ("ATTENDANCE", int)}
    scorers = pivot_dataset(
        "roster_stats", "page_id", "row_no", "player", top_points=("PTS", int)
    )
    scorers = scorers.filter("player != 'Team Totals' AND top_points IS NOT NULL")
    page_level_dfs = [
        pivot_dataset("team_misc", "page_id", **record_specs, **venue_specs),
        pivot_dataset("team_stats", "page_id", points_for=("PTS", int)),
        pivot_dataset("opponent_stats", "page_id", points_against=("PTS", int)),
        extracts["rosters"]
        .rows.groupBy("page_id")
        .agg(F.count_distinct("player").alias("players")),
        first_per_key(
            scorers, ["page_id"], [F.desc("top_points"), "row_no"]
        ).withColumnRenamed("player", "top_scorer"),
    ]
    rating_join_keys = ["site", "season", "team"]
    rating_specs = {"off_rating": ("ORTG", float), "def_rating": ("DRTG", float)}
    ratings = pivot_dataset(
        "team_ratings", "site", "season_label", "team", "row_no", **rating_specs
    )
    ratings = ratings.withColumn(
        "season", F.substring_index("season_label", "-", 1).try_cast("int") + 1
    )

    key_columns = {
        "site": urls.extract_site(url),
        "team": urls.TEAM.part(url, "team"),
        "season": urls.TEAM.year(url),
    }
    joined = reduce(
        lambda acc, df: acc.join(df, "page_id", "left"),
        page_level_dfs,
        pages.withColumns(key_columns),
    )
    scoring_columns = ("points_for", "points_against")
    roster_columns = ("players", "top_scorer", "top_points")
    summary = joined.join(
        first_per_key(ratings, rating_join_keys, ["row_no"]), rating_join_keys, "left"
    )
    summary = summary.select(
        "page_id",
        *key_columns,
        *record_specs,
        *venue_specs,
        *scoring_columns,
        *rating_specs,
        *roster_columns,
    )
    rejects = (
        extract.rejects.withColumn("dataset", F.lit(name))
        for name, extract in extracts.items()
    )
    return ExtractResult(
        summary.fillna({"players": 0}), reduce(DataFrame.union, rejects)
    )
