"""Name and page matching queries over landing zone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from courtmart.datasets.schedules import get_scheduled_games
from courtmart.functions.names import first_page_path, fold, tokenize_name
from courtmart.matching import games, players, variants
from courtmart.sources.landed import Landed

IMAGE_BASE = "https://images.example/players/"


def _read_name_requests(landed: Landed) -> DataFrame:
    return landed.read("name_requests").distinct()


def player_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog name with accents removed, along with its expected page path."""
    catalog = (
        Landed(spark, data_dir)
        .read("name_catalog")
        .withColumn("words", tokenize_name(F.col("full_name")))
    )
    return catalog.select(
        "row_no",
        fold(F.col("full_name")).alias("folded_name"),
        first_page_path(F.col("words")).alias("page_path"),
    )


def fuzzy_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested name to the closest catalog name within an edit distance of four."""
    landed = Landed(spark, data_dir)
    matched = players.with_catalog_match(
        _read_name_requests(landed), "typed_name", landed.read("name_catalog")
    )
    return matched.select("request_id", "catalog_row_no", "matched_name", "edits")


def player_page_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested name, as entered, to a player page."""
    landed = Landed(spark, data_dir)
    index = players.player_page_index(landed.read("site_pages"))
    matched = players.with_player_page(_read_name_requests(landed), "typed_name", index)
    return matched.select(
        "request_id", "page_path", F.col("player_page_id").alias("page_id")
    )


def player_headshots(
    spark: SparkSession,
    data_dir: str,
    image_base: str = IMAGE_BASE,
    use_aliases: bool = False,
) -> DataFrame:
    """Return the catalog name, page path and headshot URL for each requested name."""
    landed = Landed(spark, data_dir)
    catalog = landed.read("name_catalog")
    fetches = landed.read("site_pages")
    aliases = landed.read("player_aliases") if use_aliases else None
    resolved = players.resolve_players(
        _read_name_requests(landed), "typed_name", catalog, fetches, aliases
    )
    return players.with_headshot_url(resolved, image_base).select(
        "request_id", "matched_name", "page_path", "image_url"
    )


def game_page_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled game with its page path."""
    landed = Landed(spark, data_dir)
    return games.with_game_path(get_scheduled_games(landed), landed.read("site_pages"))


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player name variants across staged rosters and shots."""
    landed = Landed(spark, data_dir)
    return variants.cluster_name_variants(
        landed.read("staged_rosters"), landed.read("staged_shots")
    )


def reclaimable_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shooters not found on any roster, with their shot count and most likely roster name."""
    landed = Landed(spark, data_dir)
    return variants.suggest_spellings(
        landed.read("staged_rosters"), landed.read("staged_shots")
    )
