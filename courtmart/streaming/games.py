"""Streaming jobs that build the match dimension from schedule feeds and the scoreboard from plays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtmart.datasets.schedules import extract_feed_games
from courtmart.operators.joins import join_lookup
from courtmart.plans import star
from courtmart.plans.schema import DIM_MATCH, GAME, GAME_COLUMNS, by_month, by_season
from courtmart.plans.transform import clean_schedule
from courtmart.reports.games import get_scored_plays
from courtmart.scratch import Scratch
from courtmart.session import run_concurrently
from courtmart.sources.feeds import (
    parse_feeds,
    get_rejected_listings,
    filter_usable_feeds,
)
from courtmart.storage.merge import insert_if_absent, later, upsert
from courtmart.storage.tables import TableSpec
from courtmart.streaming.job import StreamJob

FEED_REJECTS = TableSpec(
    "live_matches_rejects",
    "feed_id bigint, site string, reason string, listing_no int, date_text string",
    key=("feed_id", "listing_no"),
)
_SCORE_FIELDS = ("quarter_no", "time_remaining", "home_score", "away_score")
_SCORE_COLUMNS = "quarter_no int, time_remaining string, home_score int, away_score int"
SEEN_PLAYS = TableSpec(
    "seen_plays",
    f"row_id bigint, loaded_at timestamp_ntz, {GAME_COLUMNS}, {_SCORE_COLUMNS}",
    key=("row_id",),
    period=by_month("game_date"),
    bucket_by=GAME,
)
SCOREBOARD = TableSpec(
    "scoreboard",
    f"{GAME_COLUMNS}, last_row_id bigint, {_SCORE_COLUMNS}, plays bigint, updated_at timestamp_ntz",
    key=GAME,
    period=by_season("game_date"),
)


@dataclass(frozen=True)
class LiveMatches(StreamJob):
    """Upserts each game into the match dimension from the latest feed that lists it, preserving its surrogate id.

    A feed that contains a duplicate game is rejected entirely.
    """

    team_names: DataFrame

    name = "live_matches"
    source = "schedule_feeds"

    def merge(self, batch: DataFrame) -> None:
        with Scratch(self.area.spark) as scratch:
            feeds = scratch.save(parse_feeds(batch))
            staged = extract_feed_games(filter_usable_feeds(feeds), self.team_names)
            games = clean_schedule(staged.withColumnRenamed("feed_id", "load_id"))
            rejected_ids = scratch.save(
                star.find_duplicate_games(games).select("load_id").distinct()
            )
            matches = star.build_match_dimension(
                star.filter_accepted_loads(games, rejected_ids), applied_by="fetched_at"
            )
            rejected_feeds = feeds.select(
                "feed_id", "site", F.lit("repeated_game").alias("reason")
            )
            rejected_feeds = rejected_feeds.join(
                rejected_ids.toDF("feed_id"), "feed_id"
            )
            rejects = get_rejected_listings(feeds).unionByName(
                rejected_feeds, allowMissingColumns=True
            )
            is_newer = later("fetched_at", "last_load_id")
            run_concurrently(
                self.area.spark,
                lambda: upsert(
                    self.area.table(DIM_MATCH),
                    matches,
                    is_newer,
                    keep=["first_load_id"],
                ),
                lambda: insert_if_absent(
                    self.area.table(FEED_REJECTS), rejects, rules=()
                ),
            )

    def result(self) -> DataFrame:
        matches = self.area.table(DIM_MATCH).read()
        return matches.drop("fetched_at", "first_load_id").withColumnRenamed(
            "last_load_id", "last_feed_id"
        )


class Scoreboard(StreamJob):
    """Maintains each game's latest play and play count, handling late, duplicate and out-of-order plays."""

    name = "scoreboard"
    source = "staged_plays"

    def merge(self, batch: DataFrame) -> None:
        state = self.area.table(SEEN_PLAYS)
        plays = get_scored_plays(batch).select(state.schema.names)
        insert_if_absent(state, plays, rules=())

        affected = join_lookup(
            state.read(state.partitions_of(plays)),
            plays.select(*GAME).distinct(),
            GAME,
            "left_semi",
        )
        latest = F.max(
            F.struct(F.col("row_id").alias("last_row_id"), *_SCORE_FIELDS)
        ).alias("latest")
        scores = affected.groupBy(*GAME).agg(
            latest, F.count("*").alias("plays"), F.max("loaded_at").alias("updated_at")
        )
        upsert(self.area.table(SCOREBOARD), scores.select("*", "latest.*"), rules=())

    def result(self) -> DataFrame:
        return self.area.table(SCOREBOARD).read()
