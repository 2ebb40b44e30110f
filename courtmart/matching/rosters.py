"""Normalize player names to their roster spelling, since accents are inconsistent across a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions import urls
from courtmart.functions.arrays import bind_once
from courtmart.pages.fetches import get_current_pages, parse
from courtmart.pages.markup import TableParser
from courtmart.pages.tables import column_values, table_with_id
from courtmart.scratch import checkpoint_eagerly

ROSTER_TABLE = "roster"


def extract_roster_names() -> Column:
    """Extract the player names from a team page's `tables`, or null if there is no roster table."""
    return column_values(table_with_id(ROSTER_TABLE), "Player")


def extract_team_rosters(fetches: DataFrame) -> DataFrame:
    """Return one row per current team page with `site`, `team`, `season` and a `roster` array of names."""
    url = F.col("url")
    rosters = parse(
        get_current_pages(fetches, urls.TEAM), tables=TableParser(ROSTER_TABLE, first=1)
    ).select(
        urls.extract_site(url).alias("site"),
        urls.TEAM.part(url, "team").alias("team"),
        urls.TEAM.year(url).alias("season"),
        extract_roster_names().alias("roster"),
    )
    return checkpoint_eagerly(rosters)


def best_roster_match(name: Column, roster: Column) -> Column:
    """Return the roster `player` matching `name` at the most character positions, with that count as `score`.

    Ties go to the earlier player. Returns null if `name` has only ASCII letters and spaces, or if no position matches.
    """

    def score_candidate(player: Column, index: Column) -> Column:
        positions = F.sequence(F.lit(1), F.least(F.length(name), F.length(player)))
        score = F.size(
            F.filter(
                positions,
                lambda pos: F.substring(name, pos, 1) == F.substring(player, pos, 1),
            )
        )
        return F.struct(
            score.alias("score"), (-index).alias("earliness"), player.alias("player")
        )

    candidates = F.filter(
        F.transform(roster, score_candidate), lambda candidate: candidate["score"] > 0
    )
    return F.when(name.rlike("[^A-Za-z ]"), F.array_max(candidates))


def to_roster_spelling(name: Column, roster: Column) -> Column:
    """Return the roster spelling of `name`, falling back to `name` if there is no match."""
    return F.coalesce(best_roster_match(name, roster)["player"], name)


def build_spelling_map(names: Column, roster: Column) -> Column:
    """Map each distinct name to its roster spelling, so a name repeated across a page's tables is scored only once."""

    def build_entries(roster_names: Column) -> Column:
        return F.transform(
            F.array_distinct(names),
            lambda name: F.struct(name, to_roster_spelling(name, roster_names)),
        )

    return F.map_from_entries(bind_once(roster, build_entries))
