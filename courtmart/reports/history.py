"""Rebuild the change history that the warehouse does not retain from schedule, roster and injury list snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtmart.datasets.league import extract_injury_listings
from courtmart.datasets.schedules import extract_feed_games
from courtmart.functions import urls
from courtmart.functions.text import is_present
from courtmart.operators.sequences import SequenceSpec, with_running_sums
from courtmart.operators.winners import first_per_key
from courtmart.pages.fetches import (
    filter_successful_fetches,
    parse,
    repartition_by_page_id,
)
from courtmart.pages.markup import TableParser
from courtmart.plans.schema import GAME, VENUE_AND_TYPE
from courtmart.scratch import checkpoint_eagerly
from courtmart.sources.feeds import parse_feeds, filter_usable_feeds

_SNAPSHOTS_PER_BLOCK = 4096


def _number_downloads_by_site(downloads: DataFrame, id_column: str) -> DataFrame:
    """Return each download's `site`, `fetched_at` and id, with its per-site sequence number as `download_no`."""
    sequence_spec = SequenceSpec(["site"], block="day", order=["fetched_at", id_column])
    dated_downloads = downloads.select(
        "site", "fetched_at", id_column, F.col("fetched_at").cast("date").alias("day")
    )
    return checkpoint_eagerly(
        with_running_sums(dated_downloads, sequence_spec, download_no=F.lit(1)).drop(
            "day"
        )
    )


def schedule_changes(schedule_feeds: DataFrame, team_names: DataFrame) -> DataFrame:
    """Return the games added, removed or changed between consecutive usable feeds from the same site."""
    feeds = checkpoint_eagerly(filter_usable_feeds(parse_feeds(schedule_feeds)))
    download_order = _number_downloads_by_site(feeds, "feed_id")
    games = extract_feed_games(feeds, team_names).dropna(subset=list(GAME))

    # Emit each game twice: as the new value in its own feed's diff and as the old value in the next feed's diff.
    listing = F.struct("listing_no", F.struct(*VENUE_AND_TYPE).alias("details"))
    new_details, old_details = (
        F.min(F.when(F.col("ahead") == offset, listing))["details"] for offset in (0, 1)
    )
    changes = (
        games.join(download_order.select("feed_id", "download_no"), "feed_id")
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "site", (F.col("download_no") + F.col("ahead")).alias("download_no"), *GAME
        )
        .agg(new_details.alias("new"), old_details.alias("old"))
        .join(download_order, ["site", "download_no"])
        .filter("download_no > 1 AND NOT new <=> old")
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    value_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("arena", "game_type")
        for side in ("old", "new")
    )
    return changes.select(
        "feed_id", *GAME, "site", change_kind.alias("change_kind"), *value_columns
    )


def roster_history(staged_rosters: DataFrame) -> DataFrame:
    """Return each player's stints (consecutive seasons with one team), with the latest jersey number for each."""
    jersey_record = F.when(
        is_present(F.col("jersey")), F.struct("loaded_at", "row_id", "jersey")
    )
    player_seasons = (
        staged_rosters.filter(
            F.col("season").isNotNull()
            & is_present(F.col("player"))
            & is_present(F.col("team"))
        )
        .groupBy("player", "team", "season")
        .agg(
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
            F.max(jersey_record).alias("worn"),
        )
    )
    stint_key = F.col("season").cast("bigint") - F.row_number().over(
        Window.partitionBy("player", "team").orderBy("season")
    )
    return (
        player_seasons.withColumn("stint", stint_key)
        .groupBy("player", "team", "stint")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("worn")["jersey"].alias("last_jersey"),
        )
        .drop("stint")
    )


def injury_spells(
    fetches: DataFrame, team_names: DataFrame, block_size: int = _SNAPSHOTS_PER_BLOCK
) -> DataFrame:
    """Return each run of a site's consecutive injury snapshots listing a player, and when the next one cleared them."""
    pages = repartition_by_page_id(
        filter_successful_fetches(fetches, urls.INJURIES).select(
            "page_id", "url", "fetched_at", "html"
        )
    )
    snapshots = checkpoint_eagerly(
        parse(pages, tables=TableParser(first=1)).filter(F.size("tables") > 0)
    )
    download_order = _number_downloads_by_site(
        snapshots.withColumn("site", urls.extract_site(F.col("url"))), "page_id"
    )

    entry_key = ["page_id", "player", "team"]
    entries = extract_injury_listings(snapshots, team_names).rows.filter(
        "player IS NOT NULL"
    )
    entries = (
        first_per_key(entries, entry_key, ["row_no"])
        .select(*entry_key, "injury")
        .join(download_order, "page_id")
    )
    entries = checkpoint_eagerly(
        entries.withColumn("block", F.expr(f"download_no DIV {block_size}"))
    )
    player_key = ["site", "player", "team"]
    spells = (
        with_running_sums(
            entries,
            SequenceSpec(player_key, "block", ["download_no"]),
            listing_no=F.lit(1),
        )
        .groupBy(*player_key, F.col("download_no") - F.col("listing_no"))
        .agg(
            F.min_by("page_id", "download_no").alias("first_page_id"),
            F.min_by("injury", "download_no").alias("injury"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("snapshots"),
            (F.max("download_no") + 1).alias("next_no"),
        )
    )
    next_snapshots = download_order.select(
        "site",
        F.col("download_no").alias("next_no"),
        F.col("fetched_at").alias("cleared_at"),
    )
    return spells.join(next_snapshots, ["site", "next_no"], "left").select(
        "first_page_id",
        "player",
        "team",
        "injury",
        "first_seen",
        "last_seen",
        "cleared_at",
        "snapshots",
    )
