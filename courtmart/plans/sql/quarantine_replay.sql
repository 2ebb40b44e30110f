-- The shots that a load of three deliveries has to hold, with the runs that hold and release them.
-- uses: clean_schedule, clean_rosters, classified_shots, dim_team
WITH runs (run_no, opens, closes) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2018-06-01'),
           (2, TIMESTAMP '2018-06-01', TIMESTAMP '2019-06-01'),
           (3, TIMESTAMP '2019-06-01', TIMESTAMP 'infinity')
), games AS (
    SELECT run_no, c.*
    FROM clean_schedule c JOIN staged_schedule s USING (row_id) JOIN runs ON s.loaded_at >= opens AND s.loaded_at < closes
), matches AS (
    SELECT game_date, home_team, away_team, min(run_no) AS match_since
    FROM games
    ANTI JOIN (
        SELECT run_no, load_id FROM games GROUP BY run_no, load_id, game_date, home_team, away_team HAVING count(*) > 1
    ) USING (run_no, load_id)
    GROUP BY ALL
), players AS (
    SELECT c.player, min(run_no) AS player_since
    FROM clean_rosters c JOIN staged_rosters s USING (row_id) JOIN runs ON s.loaded_at < closes
    GROUP BY ALL
), shots AS (
    SELECT classified_shots.*, run_no,
           CASE WHEN clock IS NOT NULL AND team_abv IS NOT NULL AND match_since + player_since IS NOT NULL
                THEN greatest(run_no, match_since, player_since) END AS matched_run
    FROM classified_shots
    JOIN runs ON loaded_at >= opens AND loaded_at < closes
    LEFT JOIN matches USING (game_date, home_team, away_team)
    LEFT JOIN players USING (player)
    LEFT JOIN dim_team ON team_abv = player_team
), copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_date, home_team, away_team, player, quarter_no, clock, x_pos, y_pos
        ORDER BY matched_run NULLS LAST, loaded_at, row_id
    ) AS copy_no
    FROM shots
)
SELECT row_id, game_date, player, run_no AS held_run, matched_run AS released_run,
       CASE WHEN matched_run IS NULL THEN 'held' WHEN copy_no = 1 THEN 'inserted' ELSE 'duplicate' END AS outcome
FROM copies
WHERE matched_run IS DISTINCT FROM run_no
