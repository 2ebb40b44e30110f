"""Extract games from schedule feeds and resolve their team codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.matching.teams import with_nickname_code
from courtmart.operators.winners import last_per_key
from courtmart.scratch import checkpoint_eagerly
from courtmart.sources.feeds import parse_feeds, filter_usable_feeds
from courtmart.sources.landed import Landed


def extract_feed_games(usable_feeds: DataFrame, team_names: DataFrame) -> DataFrame:
    """Return one row per game in each usable feed, with the home and away nicknames mapped to team codes."""
    games = usable_feeds.select("site", "feed_id", "fetched_at", F.inline("games"))
    games = with_nickname_code(games, team_names, F.col("home_name"), "home_team")
    return with_nickname_code(games, team_names, F.col("away_name"), "away_team")


def get_latest_schedule(parsed_feeds: DataFrame, team_names: DataFrame) -> DataFrame:
    """Return the games in each site's latest usable feed, so a corrupt download does not mask earlier data."""
    return extract_feed_games(
        last_per_key(
            filter_usable_feeds(parsed_feeds), ["site"], ["fetched_at", "feed_id"]
        ),
        team_names,
    )


def get_scheduled_games(landing_zone: Landed) -> DataFrame:
    """Return the distinct `site`, `game_date`, `home_team` and `away_team` rows of the latest schedules."""
    schedule = get_latest_schedule(
        checkpoint_eagerly(parse_feeds(landing_zone.read("schedule_feeds"))),
        landing_zone.read("team_names"),
    )
    return schedule.select("site", "game_date", "home_team", "away_team").distinct()
