"""Streaming job entry points. Each processes all available landing data into a new storage area, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtmart.plans.schema import GAME, SHOT_MEASURES
from courtmart.plans.transform import read_archived_staging, clean
from courtmart.sources.landed import Landed
from courtmart.storage.tables import Area
from courtmart.streaming.games import LiveMatches, Scoreboard
from courtmart.streaming.job import StreamJob
from courtmart.streaming.shots import ChartShots, FactFeed, WeeklyShooting


def _run_catch_up(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(Landed(job.area.spark, data_dir).stream(job.source))


def stream_shot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream shot chart pages and return the shots from the latest version of each page."""
    return _run_catch_up(ChartShots(Area.empty(spark)), data_dir)


def stream_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed schedule feeds into the match dimension and return it."""
    return _run_catch_up(
        LiveMatches(Area.empty(spark), Landed(spark, data_dir).read("team_names")),
        data_dir,
    )


def stream_weekly_team_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly shooting totals per team, including late-arriving shots and excluding duplicates."""
    return _run_catch_up(WeeklyShooting(Area.empty(spark)), data_dir)


def stream_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream plays and return the latest score for each game."""
    return _run_catch_up(Scoreboard(Area.empty(spark)), data_dir)
