-- Each team's shooting by its days of rest.
-- uses: distinct_shots
WITH rested AS (
    SELECT player_team, game_date,
           game_date - lag(game_date) OVER (PARTITION BY player_team, season ORDER BY game_date) - 1 AS rest
    FROM (SELECT DISTINCT player_team, season, game_date FROM distinct_shots)
)
SELECT player_team, CAST(if(rest > 3, 3, rest) AS INTEGER) AS rest_days, count(DISTINCT game_date) AS playing_days,
       count(*) AS attempts, count(*) FILTER (made) AS makes, makes / attempts AS fg_pct
FROM distinct_shots JOIN rested USING (player_team, game_date)
GROUP BY player_team, rest_days
