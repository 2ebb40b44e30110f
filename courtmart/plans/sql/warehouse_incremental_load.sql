-- The size of each warehouse table after three runs, the first of which sees only the rows staged before 2019.
-- uses: clean_schedule, clean_rosters, classified_shots, dim_team, dim_shot_zone
WITH runs (run_no, horizon) AS (
    VALUES (1, TIMESTAMP '2019-01-01'), (2, TIMESTAMP 'infinity'), (3, TIMESTAMP 'infinity')
), seen_games AS (
    SELECT run_no, c.* FROM clean_schedule c JOIN staged_schedule s USING (row_id) JOIN runs ON s.loaded_at < horizon
), matches AS (
    SELECT game_date, home_team, away_team, min(run_no) AS since
    FROM seen_games
    ANTI JOIN (
        SELECT run_no, load_id FROM seen_games
        GROUP BY run_no, load_id, game_date, home_team, away_team HAVING count(*) > 1
    ) USING (run_no, load_id)
    GROUP BY ALL
), players AS (
    SELECT c.player, min(run_no) AS since
    FROM clean_rosters c JOIN staged_rosters s USING (row_id) JOIN runs ON s.loaded_at < horizon
    GROUP BY ALL
), seen_shots AS (
    SELECT * FROM classified_shots JOIN runs ON loaded_at < horizon
), members AS (
    SELECT 'dim_match' AS table_name, since FROM matches
    UNION ALL SELECT 'dim_player', since FROM players
    UNION ALL SELECT 'dim_team', 1 FROM dim_team
    UNION ALL SELECT 'dim_shot_zone', 1 FROM dim_shot_zone
    UNION ALL SELECT 'dim_time', min(run_no) FROM seen_shots GROUP BY quarter_no, clock
    UNION ALL
    SELECT 'fact_shots', min(run_no)
    FROM seen_shots
    JOIN matches USING (game_date, home_team, away_team)
    JOIN players USING (player)
    JOIN dim_team ON team_abv = player_team
    WHERE clock IS NOT NULL AND matches.since <= run_no AND players.since <= run_no
    GROUP BY game_date, home_team, away_team, player, quarter_no, clock, x_pos, y_pos
), lines AS (
    SELECT run_no,
           unnest(['dim_team', 'dim_match', 'dim_time', 'dim_player', 'dim_shot_zone', 'fact_shots']) AS table_name
    FROM runs
)
SELECT run_no, table_name,
       count(*) FILTER (since = run_no) AS rows_inserted, count(*) FILTER (since <= run_no) AS rows_after
FROM lines LEFT JOIN members USING (table_name)
GROUP BY run_no, table_name
