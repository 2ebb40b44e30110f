"""All-star game box scores for both sides, including players who were selected but did not play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.datasets import stats
from courtmart.datasets.extracts import ExtractResult, build_rejects
from courtmart.datasets.players import season_rows
from courtmart.functions import urls
from courtmart.functions.arrays import bind_once
from courtmart.functions.dates import season_label
from courtmart.functions.names import fold
from courtmart.matching.players import resolve_players
from courtmart.operators.columns import explode_with_position
from courtmart.operators.joins import join_lookup
from courtmart.operators.winners import first_per_key
from courtmart.pages import tables
from courtmart.pages.elements import children_of, elements_by_tag
from courtmart.pages.fetches import get_current_pages, join_page_content, parse
from courtmart.pages.markup import ElementParser, TableParser
from courtmart.pages.tables import cell
from courtmart.scratch import checkpoint_eagerly

FIRST_YEAR = 1951
_PLAYER_SEASON_KEYS = ("player_page_id", "season_label")


def _drop_first_matching_row(table: Column, header: str, value: str) -> Column:
    """Drop the first of the table's `rows` whose `header` cell equals `value`. If none matches, `rows` becomes null."""
    rows = table["rows"]
    row_no = tables.first_row_no(
        lambda cells: cell(header, cells, table["headers"]) == value, rows
    )
    return table.withField(
        "rows",
        F.concat(
            F.slice(rows, 1, row_no - 1), F.slice(rows, row_no + 1, F.array_size(rows))
        ),
    )


def _side_headings() -> Column:
    """Return the two sides' headings. A page's first heading and table belong to the line score and are skipped."""
    return F.slice(
        children_of(
            elements_by_tag("h2"), elements_by_tag("div", of_class="section_heading")
        ),
        2,
        2,
    )


def _side_tables() -> Column:
    """Return each side's table with a `side` field added and its two repeated header rows removed."""
    sides = F.zip_with(
        F.slice("tables", 2, 2),
        _side_headings(),
        lambda table, h2: table.withField("side", h2["text"]),
    )
    sides = F.transform(
        sides, lambda side: _drop_first_matching_row(side, "Starters", "Reserves")
    )
    return F.transform(
        sides, lambda side: _drop_first_matching_row(side, "MP", "Totals")
    )


def _selected_players() -> Column:
    """Extract the players linked in the note below the tables, each with the side that follows in parentheses."""
    items = children_of(
        elements_by_tag("li"), elements_by_tag("ul", of_class="page_index")
    )

    def parse_selections(note: Column) -> Column:
        sides = F.regexp_extract_all(F.get(note, 0)["text"], F.lit(r"\((.*?)\)"))
        return F.transform(
            children_of(elements_by_tag("a"), note),
            lambda link, index: F.struct(
                link["text"].alias("name"), F.get(sides, index).alias("side")
            ),
        )

    return bind_once(
        F.slice(children_of(elements_by_tag("div"), items), 1, 1), parse_selections
    )


def _read_games(fetches: DataFrame, last_year: int) -> ExtractResult:
    """Return one row per valid page, with its `site`, `season`, two `sides` and `selections`, and reject the rest."""
    url = F.col("url")
    season = urls.ALL_STAR.year(url)
    element_parser = ElementParser("ul[class]", "li", with_text=("div", "h2", "a"))
    reject_reason = (
        F.when(F.size("tables") < 3, "no_table")
        .when(F.size(_side_headings()) < 2, "no_heading")
        .when(
            F.exists("sides", lambda side: F.get(side["rows"], 0).isNull()),
            "no_marker_row",
        )
    )
    raw_pages = get_current_pages(
        fetches.filter(season.between(FIRST_YEAR, last_year)), urls.ALL_STAR
    )
    pages = checkpoint_eagerly(
        parse(raw_pages, tables=TableParser(first=3), elements=element_parser)
        .withColumns(
            {
                "site": urls.extract_site(url),
                "season": season,
                "sides": _side_tables(),
                "selections": _selected_players(),
            }
        )
        .withColumn("fault", reject_reason)
        .drop("tables", "elements")
    )
    return ExtractResult(
        pages.filter("fault IS NULL"),
        build_rejects(pages.filter("fault IS NOT NULL"), F.col("fault")),
    )


def _extract_player_rows(games: DataFrame) -> DataFrame:
    """Return both sides' player rows with normalized names, excluding each table's final totals row."""
    sides = games.select("page_id", "season", F.inline("sides")).withColumns(
        {
            "rows": F.slice("rows", 1, F.size("rows") - 1),
            "stats": stats.names(skip=["Starters", "Tm"]),
        }
    )
    rows = tables.explode_body_rows(sides).withColumns(
        {"name": cell("Starters"), "team": cell("Tm")}
    )
    return rows.withColumn("player", fold(F.col("name")))


def _get_first_team_per_season(page_ids: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the first `team` listed per `season_label` for each `player_page_id` in `page_ids`."""
    player_fetches = fetches.filter(F.col("url").contains(urls.PLAYER.folder))
    pages = join_page_content(
        player_fetches,
        checkpoint_eagerly(page_ids.withColumn("page_id", F.col("player_page_id"))),
    )
    seasons = season_rows(
        parse(pages, tables=TableParser("per_game", first=1))
    ).withColumn("team", cell("Tm"))
    return first_per_key(seasons, _PLAYER_SEASON_KEYS, ["row_no"]).select(
        *_PLAYER_SEASON_KEYS, "team"
    )


def _find_absent_players(
    games: DataFrame, fetches: DataFrame, catalog: DataFrame
) -> DataFrame:
    absent_players = checkpoint_eagerly(
        explode_with_position(games, "selections", "link_no", "selection")
        .withColumns(
            {"side": F.col("selection.side"), "player": fold(F.col("selection.name"))}
        )
        .filter(F.array_contains("sides.side", F.col("side")))
        .select("page_id", "link_no", "site", "season", "side", "player")
        .join(_extract_player_rows(games), ["page_id", "side", "player"], "left_anti")
    )
    resolved = resolve_players(absent_players, "player", catalog, fetches)
    resolved = checkpoint_eagerly(
        resolved.withColumn("season_label", season_label(F.col("season")))
    )
    teams = _get_first_team_per_season(
        resolved.select("player_page_id").distinct(), fetches
    )
    return join_lookup(resolved, teams, _PLAYER_SEASON_KEYS).select(
        "page_id", "link_no", "season", "side", "player", "team"
    )


def get_absent_players(
    fetches: DataFrame, catalog: DataFrame, last_year: int
) -> DataFrame:
    """Return selected players who are missing from their side's box score, with their first team of that season."""
    return _find_absent_players(_read_games(fetches, last_year).rows, fetches, catalog)


def box_scores(fetches: DataFrame, catalog: DataFrame, last_year: int) -> ExtractResult:
    """Extract all-star stats through `last_year`. Each absent player gets one row with a null stat and `played` false."""
    games, rejects = _read_games(fetches, last_year)
    id_columns = ["page_id", "season", "side", "player", "team"]
    player_stats = stats.unpivot_stats(
        _extract_player_rows(games).withColumn("played", F.lit(True)),
        *id_columns,
        "played",
        "stat",
    )
    absent_players = _find_absent_players(games, fetches, catalog).select(
        *id_columns, F.lit(False).alias("played")
    )
    return ExtractResult(
        player_stats.unionByName(absent_players, allowMissingColumns=True), rejects
    )
