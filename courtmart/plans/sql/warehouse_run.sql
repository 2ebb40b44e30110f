-- The size of each warehouse table, and how many of its rows the fact uses.
-- uses: dim_team, dim_match, dim_time, dim_player, dim_shot_zone, fact_shots
SELECT table_name, row_count, row_count AS distinct_ids, used_rows
FROM (
    SELECT 'fact_shots' AS table_name, count(*) AS row_count, count(*) AS used_rows FROM fact_shots
    UNION ALL SELECT 'dim_team', (SELECT count(*) FROM dim_team), count(DISTINCT team) FROM fact_shots
    UNION ALL SELECT 'dim_player', (SELECT count(*) FROM dim_player), count(DISTINCT player) FROM fact_shots
    UNION ALL SELECT 'dim_shot_zone', (SELECT count(*) FROM dim_shot_zone), count(DISTINCT zone) FROM fact_shots
    UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time), count(DISTINCT (quarter_no, clock)) FROM fact_shots
    UNION ALL SELECT 'dim_match', (SELECT count(*) FROM dim_match), count(DISTINCT (game_date, home_team, away_team))
              FROM fact_shots
)
