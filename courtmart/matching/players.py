"""Resolve user-entered player names to catalog entries and player pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtmart.functions import urls
from courtmart.functions.names import fold, tokenize_name, player_path_prefix
from courtmart.operators.edit_distance import find_nearest_entries
from courtmart.operators.joins import join_lookup
from courtmart.operators.winners import first_per_key
from courtmart.pages.elements import descendants_of, elements_by_tag
from courtmart.pages.fetches import get_current_pages, parse
from courtmart.pages.markup import ElementParser
from courtmart.scratch import checkpoint_eagerly
from courtmart.session import run_concurrently

MAX_EDITS = 4
_NUMBERED_PLAYER_PAGE = r"(?s)\Ahttps://[^/]*(/players/.*[0-9]{2})\.html\z"


def with_catalog_match(
    df: DataFrame, name_col: str, catalog: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Add `catalog_row_no`, `matched_name` and `edits` for the catalog name closest to `name_col` by edit distance.

    Matching is case-insensitive and ignores accents in `name_col`. Ties go to the earlier catalog row. All three
    columns are null if there is no match.
    """
    df = df.withColumn("text", F.lower(fold(F.col(name_col))))
    rank = F.struct(
        F.col("row_no").alias("catalog_row_no"),
        F.col("full_name").alias("matched_name"),
    )
    entries = catalog.select(F.lower("full_name").alias("entry"), rank.alias("rank"))
    matches = find_nearest_entries(df, entries, max_edits).select(
        "text", "rank.*", "edits"
    )
    return join_lookup(df, matches, ["text"]).drop("text")


def with_player_page(
    df: DataFrame, name_col: str, index: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Add `page_path` and `player_page_id` by looking up `site` and `name_col` in a `player_page_index`.

    Players who share a path stem are numbered 01, 02 and so on, and a site may omit the leading words of a surname.
    The search starts with the longest surname whose page 01 exists and scans the pages in order until a heading
    matches the player's first name. If a heading does not share that name's first two letters, the search falls back
    to the next shorter surname. A missing page or heading ends the search, leaving both columns null.

    `aliases` (`alias_id`, `site`, `name`, `page_path`) overrides the search for players whose page uses a former
    name. Accents are ignored, and the first alias with a path is used even if its page has not been ingested.
    """
    names = df.select("site", name_col).dropna().distinct()
    matched = join_lookup(
        df, _match_names_to_pages(names, name_col, index), ["site", name_col]
    )
    if aliases is None:
        return matched
    valid_aliases = aliases.dropna().select(
        "alias_id", "site", fold(F.col("name")).alias("folded"), "page_path"
    )
    pages = index.select("site", "page.*").distinct()
    alias_lookup = join_lookup(
        first_per_key(valid_aliases, ["site", "folded"], ["alias_id"]),
        pages,
        ["site", "page_path"],
    )
    page = F.struct("page_path", "player_page_id")
    alias_lookup = alias_lookup.select("site", "folded", page.alias("alias"))
    joined = join_lookup(
        matched.withColumn("folded", fold(F.col(name_col))),
        alias_lookup,
        ["site", "folded"],
    )
    resolved_columns = {
        column: F.coalesce("alias", page)[column]
        for column in ("page_path", "player_page_id")
    }
    return joined.withColumns(resolved_columns).drop("folded", "alias")


def player_page_index(fetches: DataFrame) -> DataFrame:
    """Build an index of player pages with `site`, `stem`, `number`, the heading's `first_name` and a `page` struct.

    A stem may contain any character of a name, including digits, so a path gets one row per valid stem/number split.
    """
    candidates = get_current_pages(
        fetches.filter(F.col("url").rlike(_NUMBERED_PLAYER_PAGE))
    )
    path, num_digits = F.col("path"), F.col("digits")
    suffix = F.right(path, num_digits)
    page = F.struct(
        F.concat(path, F.lit(".html")).alias("page_path"),
        F.col("page_id").alias("player_page_id"),
    )
    return checkpoint_eagerly(
        parse(candidates, elements=ElementParser("h1", with_text=["span"], until="h1"))
        .withColumn(
            "heading",
            F.get(
                descendants_of(
                    elements_by_tag("span"), F.slice(elements_by_tag("h1"), 1, 1)
                ),
                0,
            )["text"],
        )
        .withColumn("path", F.regexp_extract("url", _NUMBERED_PLAYER_PAGE, 1))
        .withColumn(
            "digits",
            F.explode(
                F.sequence(F.lit(2), F.length(F.regexp_extract(path, r"[0-9]+\z", 0)))
            ),
        )
        .filter((num_digits == 2) | ~suffix.startswith("0"))
        .select(
            urls.extract_site(F.col("url")).alias("site"),
            F.left(path, F.length(path) - num_digits).alias("stem"),
            suffix.try_cast("bigint").alias("number"),
            F.get(tokenize_name(F.col("heading")), 0).alias("first_name"),
            page.alias("page"),
        )
        .filter("number >= 1")
    )


def _summarize_page_chains(pages: DataFrame) -> DataFrame:
    """Summarize each stem's consecutive pages from 01 whose first names share a two-letter prefix, `letters`.

    `last_number` is the last page of the chain, and `leads_on` is true if the next page exists with a different prefix.
    """
    pages = pages.select(
        "site", "stem", "number", F.col("first_name").substr(1, 2).alias("letters")
    )
    next_pages = pages.selectExpr(
        "site", "stem", "number - 1 AS number", "letters AS next_letters"
    )
    is_chain_end = ~(F.col("letters") == F.col("next_letters")).eqNullSafe(True)
    chain_end = F.struct(
        F.col("number").alias("last_number"),
        F.col("next_letters").isNotNull().alias("leads_on"),
    )
    return (
        pages.join(next_pages, ["site", "stem", "number"], "left")
        .groupBy("site", "stem")
        .agg(
            F.min(F.struct("number", "letters")).alias("start"),
            F.min(F.when(is_chain_end, chain_end)).alias("end"),
        )
        .filter("start.number = 1")
        .select("site", "stem", "start.letters", "end.*")
    )


def _match_names_to_pages(
    names: DataFrame, name_col: str, pages: DataFrame
) -> DataFrame:
    """Evaluate all candidate surnames at once using many-to-one joins, then select one result per site and name."""
    first_pages = pages.groupBy("site", "stem", "first_name").agg(
        F.min(F.struct("number", "page")).alias("first")
    )
    words = F.col("words")
    candidates = (
        names.withColumn("words", tokenize_name(F.col(name_col)))
        .withColumn(
            "skipped",
            F.explode(
                F.when(F.size(words) > 1, F.sequence(F.lit(0), F.size(words) - 2))
            ),
        )
        .select(
            "site",
            name_col,
            "skipped",
            player_path_prefix(words, F.col("skipped")).alias("stem"),
            words[0].alias("first_name"),
        )
    )
    candidates = join_lookup(
        join_lookup(candidates, _summarize_page_chains(pages), ["site", "stem"]),
        first_pages,
        ["site", "stem", "first_name"],
    )

    page = F.when(F.col("first.number") <= F.col("last_number"), F.col("first.page"))
    prefix_mismatch = F.col("letters") != F.col("first_name").substr(1, 2)
    should_fall_back = (
        F.col("letters").isNotNull()
        & page.isNull()
        & (prefix_mismatch | F.col("leads_on"))
    )
    search_start = F.min(
        F.when(F.col("last_number").isNotNull(), F.col("skipped"))
    ).over(Window.partitionBy("site", name_col))
    return (
        candidates.withColumn("start", search_start)
        .filter((F.col("skipped") >= F.col("start")) & ~should_fall_back)
        .groupBy("site", name_col)
        .agg(F.min_by(page, "skipped").alias("page"))
        .select("site", name_col, "page.*")
    )


def resolve_players(
    df: DataFrame,
    name_col: str,
    catalog: DataFrame,
    fetches: DataFrame,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Match `name_col` to the catalog, then look up the matched name's page on the row's `site`."""
    matched, index = run_concurrently(
        df.sparkSession,
        lambda: with_catalog_match(df, name_col, catalog),
        lambda: player_page_index(fetches),
    )
    return with_player_page(matched, "matched_name", index, aliases)


def with_headshot_url(players: DataFrame, image_base: str) -> DataFrame:
    """Add `image_url`, the headshot URL derived from `page_path`. Nothing is downloaded."""
    file_name = F.replace(
        F.substring_index("page_path", "/", -1), F.lit(".html"), F.lit(".jpg")
    )
    return players.withColumn("image_url", F.concat(F.lit(image_base), file_name))
