-- Each team's distinct shots per week of play.
-- uses: distinct_shots
SELECT CAST(date_trunc('week', game_date) AS DATE) AS week_start, player_team, count(*) AS attempts,
       count(*) FILTER (made) AS makes, CAST(coalesce(sum(shot_value) FILTER (made), 0) AS BIGINT) AS points
FROM distinct_shots
WHERE game_date IS NOT NULL AND player_team IS NOT NULL
GROUP BY ALL
