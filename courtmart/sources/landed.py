"""Landing zone input tables. Each is a Parquet file or directory, read with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "site_pages": "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
    "schedule_feeds": "feed_id bigint, site string, fetched_at timestamp_ntz, feed_json string",
    "team_lines": "line_no bigint, line_text string",
    "team_names": "team_name string, name_kind string, team_code string, franchise_codes array<string>",
    "name_catalog": "row_no bigint, full_name string",
    "name_requests": "request_id bigint, site string, typed_name string",
    "player_aliases": "alias_id bigint, site string, name string, page_path string",
    "staged_schedule": (
        "row_id bigint, load_id bigint, loaded_at timestamp_ntz, home_team string, away_team string, game_date date, "
        "arena string, city string, arena_state string, game_type string"
    ),
    "staged_rosters": (
        "row_id bigint, loaded_at timestamp_ntz, season int, team string, jersey string, player string, pos string, "
        "height string, weight string, birth_date date, nationality string, experience string, college string"
    ),
    "staged_shots": (
        "row_id bigint, loaded_at timestamp_ntz, game_date date, home_team string, away_team string, "
        "player_team string, player string, quarter_no int, time_remaining string, x string, y string, "
        "distance string, shot_value int, make_miss string"
    ),
    "staged_plays": (
        "row_id bigint, loaded_at timestamp_ntz, game_date date, home_team string, away_team string, team string, "
        "quarter_no int, time_remaining string, home_action string, away_action string, home_score int, away_score int"
    ),
}


@dataclass(frozen=True)
class Landed:
    """A directory that stores each landing table as `<name>.parquet`."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, so use a glob pattern to also support a single file.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")
