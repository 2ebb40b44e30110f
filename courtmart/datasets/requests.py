"""Datasets for requested player names or games. Only the requested pages are parsed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.datasets.extracts import ExtractResult
from courtmart.functions import urls
from courtmart.matching.games import missing_page_reason, with_game_page
from courtmart.matching.players import resolve_players
from courtmart.operators.joins import join_lookup, salted_join
from courtmart.pages.fetches import (
    get_current_urls,
    filter_successful_fetches,
    snapshot,
)
from courtmart.scratch import checkpoint_eagerly

DatasetBuilder = Callable[[DataFrame], ExtractResult]

MAIN_PAGE_SUFFIX = ".html"


def game_log_suffixes(season: int, playoffs: bool | None = None) -> list[str]:
    """Return the path suffixes of a player's game logs: one regular season, all playoffs, or both (the default)."""
    suffixes = {False: f"/gamelog/{season}", True: "/gamelog-playoffs"}
    return [
        suffix
        for is_playoffs, suffix in suffixes.items()
        if playoffs in (None, is_playoffs)
    ]


def splits_suffixes(season: int) -> list[str]:
    return [f"/splits/{season}"]


def extract_for_players(
    dataset: DatasetBuilder,
    requests: DataFrame,
    catalog: DataFrame,
    fetches: DataFrame,
    suffixes: Sequence[str] = (MAIN_PAGE_SUFFIX,),
    aliases: DataFrame | None = None,
) -> ExtractResult:
    """Extract a player dataset for each request, adding `request_id` and `matched_name` to its rows.

    `requests` must have `request_id`, `site` and `typed_name`. The dataset reads the player's pages whose path ends in
    one of `suffixes`, e.g. `game_log_suffixes(2025)` for `players.game_logs`. Requests with no rows are rejected.
    """
    path = F.col("page_path")
    stem = F.when(
        path.endswith(MAIN_PAGE_SUFFIX),
        F.left(path, F.length(path) - len(MAIN_PAGE_SUFFIX)),
    )
    page_urls = F.array(
        *(
            urls.build_url(F.col("site"), F.concat(stem, F.lit(suffix)))
            for suffix in suffixes
        )
    )
    with snapshot(fetches.filter(F.col("url").contains(urls.PLAYER.folder))) as pages:
        resolved = resolve_players(requests, "typed_name", catalog, pages, aliases)
        request_urls = checkpoint_eagerly(
            join_lookup(
                resolved.withColumn("url", F.explode(page_urls)),
                get_current_urls(pages),
                ["url"],
            )
        )
        request_pages = request_urls.filter("page_id IS NOT NULL").select(
            "request_id", "matched_name", "page_id"
        )
        rows = checkpoint_eagerly(
            dataset(
                pages.join(
                    request_pages.select("page_id").distinct(), "page_id", "left_semi"
                )
            ).rows
        )

    fulfilled = join_lookup(
        request_pages, rows.select("page_id").distinct(), ["page_id"], "left_semi"
    )
    reason = (
        F.when(F.isnull("matched_name"), "no_match")
        .when(path.isNull(), "no_player_page")
        .when(F.count("page_id") == 0, "no_page")
        .otherwise("no_content")
    )
    unfulfilled = request_urls.join(fulfilled, "request_id", "left_anti")
    rejects = unfulfilled.groupBy(*requests.columns, "matched_name", "page_path").agg(
        reason.alias("reason")
    )
    # Salt the join to handle skew: a few names are requested very often, and each request gets all rows of the same page.
    num_partitions = int(fetches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ExtractResult(
        salted_join(rows, request_pages, "page_id", num_partitions, slice_size=128),
        rejects,
    )


def extract_for_games(
    dataset: DatasetBuilder,
    kind: urls.PageKind,
    games: DataFrame,
    fetches: DataFrame,
    team_column: str | None = None,
) -> ExtractResult:
    """Extract a dataset for each game from pages of `kind`, e.g. `boxes.box_scores` for `urls.BOX`.

    `games` must have `site`, `game_date`, `home_team` and `away_team`; the teams may be in either order. Pages are
    matched on either team, so if `team_column` is set, a page must have rows for both teams and only those rows are
    returned. Games with no rows are rejected.
    """
    # Keep team pages in the snapshot because box scores use their name spellings.
    with snapshot(fetches, urls.DAY_INDEX, kind, urls.TEAM) as pages:
        game_pages = checkpoint_eagerly(with_game_page(games, pages, kind))
        unrequested_ids = (
            filter_successful_fetches(pages, kind)
            .select("page_id")
            .join(game_pages, "page_id", "left_anti")
        )
        rows = checkpoint_eagerly(
            dataset(pages.join(unrequested_ids, "page_id", "left_anti")).rows
        )

    team = F.col(team_column) if team_column else F.lit("")
    game_teams = F.array("home_team", "away_team")
    checked_games = join_lookup(
        game_pages,
        rows.groupBy("page_id").agg(F.collect_set(team).alias("teams")),
        ["page_id"],
    )
    checked_games = checked_games.withColumn(
        "reason",
        F.when(F.isnull("page_id"), missing_page_reason())
        .when(F.isnull("teams"), "no_content")
        .when(
            F.lit(bool(team_column))
            & (F.size(F.array_except(game_teams, "teams")) > 0),
            "other_teams",
        ),
    )
    valid_games = checked_games.filter("reason IS NULL").select(
        "page_id", *games.columns
    )
    game_rows = valid_games.join(rows.drop(*games.columns).hint("merge"), "page_id")
    return ExtractResult(
        (
            game_rows.filter(F.array_contains(game_teams, team))
            if team_column
            else game_rows
        ),
        checked_games.filter("reason IS NOT NULL").select(*games.columns, "reason"),
    )
