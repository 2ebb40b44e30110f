"""Match games to their pages using the links on the daily index page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions import urls
from courtmart.operators.joins import join_lookup
from courtmart.pages.elements import descendants_of, elements_by_tag
from courtmart.pages.fetches import (
    get_current_pages,
    get_current_urls,
    filter_link_targets,
    parse,
)
from courtmart.pages.markup import ElementParser


def with_game_path(games: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add `game_path` to rows with `site`, `game_date`, `home_team` and `away_team`.

    The path is the day's first box score link containing either team code. It is null if no link matches or either
    code is null.
    """
    date = F.col("game_date")
    home = F.col("home_team")
    away = F.col("away_team")
    games = games.withColumn(
        "url",
        urls.DAY_INDEX.url(
            F.col("site"), m=F.month(date), y=F.year(date), d=F.day(date)
        ),
    )
    index_pages = parse(
        get_current_pages(fetches, urls.DAY_INDEX),
        elements=ElementParser("table[class]", "a[href]"),
    )
    index_pages = index_pages.select(
        "url",
        descendants_of(
            elements_by_tag("a"), elements_by_tag("table", of_class="teams")
        )["href"].alias("links"),
    )
    links = F.filter(
        "links",
        lambda link: link.contains("boxscores")
        & (link.contains(home) | link.contains(away)),
    )
    game_path = F.when(home.isNotNull() & away.isNotNull(), F.get(links, 0))
    return (
        games.join(index_pages, "url", "left")
        .withColumn("game_path", game_path)
        .drop("url", "links")
    )


def with_game_page(
    games: DataFrame, fetches: DataFrame, kind: urls.PageKind
) -> DataFrame:
    """Add `game_path` and the `page_id` of the game's current page of the given kind, or null if none was ingested."""
    url = urls.build_url(
        F.col("site"),
        F.replace("game_path", F.lit(urls.BOX.folder), F.lit(kind.folder)),
    )
    pages = get_current_urls(filter_link_targets(fetches, kind))
    return join_lookup(
        with_game_path(games, fetches).withColumn("url", url), pages, ["url"]
    ).drop("url")


def missing_page_reason() -> Column:
    """Return the reason code for a game that `with_game_page` could not match to a page."""
    has_unknown_team = F.col("home_team").isNull() | F.col("away_team").isNull()
    return (
        F.when(has_unknown_team, "unknown_team")
        .when(F.col("game_path").isNull(), "no_link")
        .otherwise("no_page")
    )
