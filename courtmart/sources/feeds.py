"""Parse schedule feeds. Each input row is one download of a league's full schedule as a JSON document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtmart.functions.arrays import bind_once
from courtmart.functions.dates import feed_date

# Labels of games that do not count towards the standings.
EXHIBITION_LABELS = (
    "Preseason",
    "Rising Stars Semifinal",
    "Rising Stars Championship",
    "All-Star Semifinal",
    "All-Star Championship",
)
REGULAR_SEASON = "Regular Season"

# Extract days and games as JSON strings and parse each separately, so a malformed element does not affect the rest.
_FEED_SCHEMA = "leagueSchedule struct<gameDates: array<string>>, _corrupt_record string"
_DAY_SCHEMA = "games array<string>, _corrupt_record string"
# A missing field and a JSON null have different meanings, and only the variant type distinguishes them.
_GAME_SCHEMA = """
    gameDateEst string, gameLabel variant, arenaName variant, arenaCity variant, arenaState variant,
    homeTeam struct<teamName: string>, awayTeam struct<teamName: string>
"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _field_text(field: Column) -> Column:
    """Cast a variant field to string, mapping a missing field to an empty string and a JSON null to null."""
    return F.when(field.isNull(), "").otherwise(field.try_cast("string"))


def _parse_listings(day: Column) -> Column:
    """Return a day's games as an array of JSON strings. A malformed day yields a single null listing."""

    def extract_games(parsed_day: Column) -> Column:
        is_valid = day.startswith("{") & parsed_day["_corrupt_record"].isNull()
        return F.when(is_valid, F.coalesce(parsed_day["games"], F.array())).otherwise(
            F.array(F.lit(None))
        )

    return bind_once(F.from_json(day, _DAY_SCHEMA), extract_games)


def _parse_game(text: Column, position: Column) -> Column:
    parsed_game = F.from_json(F.when(text.startswith("{"), text), _GAME_SCHEMA)
    return bind_once(parsed_game, lambda game: _build_game_struct(game, position))


def _build_game_struct(game: Column, position: Column) -> Column:
    label = _field_text(game["gameLabel"])
    return F.struct(
        (position + 1).alias("listing_no"),
        game.isNull().alias("is_junk"),
        game["gameDateEst"].alias("date_text"),
        feed_date(game["gameDateEst"]).alias("game_date"),
        game["homeTeam"]["teamName"].alias("home_name"),
        game["awayTeam"]["teamName"].alias("away_name"),
        _field_text(game["arenaName"]).alias("arena"),
        _field_text(game["arenaCity"]).alias("city"),
        _field_text(game["arenaState"]).alias("arena_state"),
        F.when(label == "", REGULAR_SEASON).otherwise(label).alias("game_type"),
    )


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Parse each feed into one row with a `readable` flag, a `listings` count, dated `games` and `undated` listings.

    Exhibition games are included in the count but excluded from both arrays.
    """
    feed_json = F.col("feed_json")
    document = F.col("document")
    # from_json ignores trailing content. Detect it by wrapping the text in an array with a sentinel and checking length.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), feed_json, F.lit(",0]"))
    ).eqNullSafe(2)
    # from_json also returns partial results for both syntax errors and type mismatches. Reject only syntax errors.
    is_valid_json = (
        document["_corrupt_record"].isNull() | F.try_parse_json(feed_json).isNotNull()
    )
    raw_listings = F.flatten(
        F.transform(document["leagueSchedule"]["gameDates"], _parse_listings)
    )
    parsed_games = F.transform("texts", _parse_game)
    non_exhibition_games = F.filter(
        parsed_games,
        lambda game: ~game["game_type"].isin(*EXHIBITION_LABELS).eqNullSafe(True),
    )
    return (
        feeds.withColumn("document", F.from_json(feed_json, _FEED_SCHEMA, _STRICT_JSON))
        .withColumn("readable", is_single_value & is_valid_json)
        .withColumn(
            "texts", F.coalesce(F.when(F.col("readable"), raw_listings), F.array())
        )
        .withColumn("counted", non_exhibition_games)
        .select(
            "feed_id",
            "site",
            "fetched_at",
            "readable",
            F.size("texts").alias("listings"),
            F.filter("counted", lambda game: game["game_date"].isNotNull()).alias(
                "games"
            ),
            F.filter("counted", lambda game: game["game_date"].isNull()).alias(
                "undated"
            ),
        )
    )


def filter_usable_feeds(parsed_feeds: DataFrame) -> DataFrame:
    """Return the parsed feeds that contain at least one valid game."""
    return parsed_feeds.filter(F.size("games") > 0).select(
        "feed_id", "site", "fetched_at", "games"
    )


def get_rejected_listings(parsed_feeds: DataFrame) -> DataFrame:
    """Return rejected feeds (null `listing_no`), malformed listings and undated games, each with a `reason`."""
    rejected_feeds = parsed_feeds.filter(F.size("games") == 0).select(
        "feed_id",
        "site",
        F.when(F.col("readable"), "no_games").otherwise("not_json").alias("reason"),
    )
    reason = F.when(F.col("is_junk"), "not_a_game").otherwise("bad_date")
    rejected_games = parsed_feeds.select("feed_id", "site", F.inline("undated")).select(
        "feed_id", "site", reason.alias("reason"), "listing_no", "date_text"
    )
    return rejected_feeds.unionByName(rejected_games, allowMissingColumns=True)
