"""Tests that streaming matches batch output when rows arrive out of order across micro-batches and one is replayed."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from courtmart.plans.transform import read_archived_staging, clean
from courtmart.sources.landed import Landed
from courtmart.statements import statement
from courtmart.storage.tables import PARTITION_BYTES_SETTING, Table
from courtmart.streaming.games import LiveMatches, Scoreboard
from courtmart.streaming.shots import ChartShots, WeeklyShooting
from tests.builders import (
    SITE,
    timestamp_at,
    shot_chart_html,
    feed,
    schedule_entry,
    shot_marker_html,
    play_row,
    shot,
    team_names,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


@pytest.fixture
def deliver_in_disorder(spark, small, tmp_path, monkeypatch):
    """Stream a table in two random halves. Fail after merging the first, before its checkpoint commit, to force a replay."""

    def run(job):
        source_table = pq.read_table(small.folder / f"{job.source}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(source_table)), len(source_table)
        )
        source_dir = tmp_path / "landed" / f"{job.source}.parquet"
        source_dir.mkdir(parents=True)
        pq.write_table(
            source_table.take(shuffled_indices[::2]), source_dir / "first.parquet"
        )
        stream_df = Landed(spark, str(source_dir.parent)).stream(
            job.source, files_per_batch=1
        )

        original_merge, batch_sizes = type(job).merge, []

        def merge_and_fail_once(self, batch_df):
            original_merge(self, batch_df)
            batch_sizes.append(batch_df.count())
            if len(batch_sizes) == 1:
                raise OSError("stopped")

        monkeypatch.setattr(type(job), "merge", merge_and_fail_once)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job.catch_up(stream_df)
        pq.write_table(
            source_table.take(shuffled_indices[1::2]), source_dir / "second.parquet"
        )
        job.catch_up(stream_df)
        result_df = job.catch_up(stream_df)
        assert batch_sizes == [
            len(shuffled_indices[::2]),
            len(shuffled_indices[::2]),
            len(shuffled_indices[1::2]),
        ]
        return result_df

    return run


def test_chart_shots_stream_matches_batch(area, small, deliver_in_disorder):
    assert_same_rows(
        deliver_in_disorder(ChartShots(area)), small.site.stream_shot_pages()
    )


def test_weekly_shooting_stream_matches_batch(area, small, deliver_in_disorder):
    assert_same_rows(
        deliver_in_disorder(WeeklyShooting(area)),
        small.sql(statement("stream_weekly_team_shooting")),
    )


def test_scoreboard_stream_matches_batch(area, small, deliver_in_disorder):
    assert_same_rows(
        deliver_in_disorder(Scoreboard(area)), small.sql(statement("stream_scoreboard"))
    )


def test_live_matches_stream_matches_batch(spark, area, small, deliver_in_disorder):
    matches_df = deliver_in_disorder(
        LiveMatches(area, Landed(spark, small.path).read("team_names"))
    )
    assert_same_rows(
        matches_df.drop("match_id"), small.sql(statement("stream_match_upsert"))
    )


def test_only_newer_successful_fetch_replaces_chart_shots_even_if_empty(spark, area):
    job = ChartShots(area)
    url = f"https://{SITE}/boxscores/shot-chart/202501040AAA.html"
    page_ids_per_batch = []
    one_shot_html = shot_chart_html(AAA=[shot_marker_html("Al Bo")])
    two_shots_html = shot_chart_html(AAA=[shot_marker_html("Al Bo")] * 2)
    for batch in (
        [(1, 1, 200, one_shot_html)],
        [(2, 0, 200, two_shots_html), (3, 9, 500, two_shots_html)],
        [(4, 2, 200, "")],
        [(5, 1, 200, two_shots_html)],
    ):
        job.merge(
            make_df(
                spark,
                "site_pages",
                [
                    (page_id, url, timestamp_at(hours), *response)
                    for page_id, hours, *response in batch
                ],
            )
        )
        page_ids_per_batch.append(collect_sorted_rows(job.result().select("page_id")))
    assert page_ids_per_batch == [[(1,)], [(1,)], [], []]


def test_late_arriving_earlier_duplicate_corrects_weekly_totals(spark, area):
    job = WeeklyShooting(area)
    for batch in (
        [shot(2)],
        [],
        [shot(1, player_team="BBB", make_miss="MISS"), shot(3, game_date=None)],
    ):
        job.merge(make_df(spark, "staged_shots", batch))
    assert_same_rows(job.result().drop("week_start"), [("BBB", 1, 0, 0)])


def test_match_upsert_preserves_ids_and_ignores_stale_and_rejected_feeds(spark, area):
    job = LiveMatches(area, make_df(spark, "team_names", team_names("AAA", "BBB")))

    def merge_and_collect(*feeds):
        rows = [
            (
                feed_id,
                SITE,
                timestamp_at(feed_id),
                feed(
                    *(schedule_entry("aaa", "bbb", arenaName=arena) for arena in arenas)
                ),
            )
            for feed_id, arenas in feeds
        ]
        job.merge(make_df(spark, "schedule_feeds", rows))
        return job.result().select("match_id", "arena", "last_feed_id").collect()

    ((match_id, _, _),) = merge_and_collect((2, ["First"]))
    assert merge_and_collect((3, ["Moved"])) == [(match_id, "Moved", 3)]
    assert merge_and_collect((1, ["Older"]), (4, ["Twice", "Twice"]), (5, [])) == [
        (match_id, "Moved", 3)
    ]
    assert_same_rows(
        area.read("live_matches_rejects").select("feed_id", "reason"),
        [(4, "repeated_game"), (5, "no_games")],
    )


@pytest.mark.parametrize(
    "kind, row, change, measure, expected",
    [
        (
            Scoreboard,
            lambda row_id, **overrides: play_row(row_id, 1, 0, **overrides),
            play_row(9999, 7, 0, home_team="T5"),
            "home_score",
            7,
        ),
        (
            WeeklyShooting,
            shot,
            shot(-1, home_team="T5", player_team="T5", shot_value=3),
            "points",
            3,
        ),
    ],
)
def test_single_row_merge_reads_and_rewrites_bucket_not_entire_period(
    spark, area, settings, monkeypatch, kind, row, change, measure, expected
):
    # The partition size limit must be well above the size of a single-row Parquet file (a few kilobytes).
    settings({PARTITION_BYTES_SETTING: "30000"})
    job, num_games = kind(area), 20_000
    job.merge(
        make_df(
            spark,
            job.source,
            [row(i, home_team=f"T{i}", player_team=f"T{i}") for i in range(num_games)],
        )
    )

    original_scan, scanned_dfs = Table._scan, []
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda *args: scanned_dfs.append(original_scan(*args)) or scanned_dfs[-1],
    )
    files_before = set(Path(area.path).rglob("*.parquet"))
    job.merge(make_df(spark, job.source, [change]))
    assert max(df.count() for df in scanned_dfs) < num_games / 4
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in set(Path(area.path).rglob("*.parquet")) - files_before
        )
        < num_games / 4
    )
    assert_same_rows(
        job.result().selectExpr("count(*)", f"max({measure})"), [(num_games, expected)]
    )
