-- Each player's shooting game by game, with the accuracy over the last ten.
-- uses: distinct_shots
SELECT player, row_number() OVER career AS game_no, game_date, home_team, away_team, attempts, makes,
       sum(makes) OVER (career ROWS 9 PRECEDING) / sum(attempts) OVER (career ROWS 9 PRECEDING) AS form_pct,
       CAST(sum(makes) OVER career AS BIGINT) AS career_makes
FROM (
    SELECT player, game_date, home_team, away_team, count(*) AS attempts, count(*) FILTER (made) AS makes
    FROM distinct_shots
    WHERE player || game_date || home_team || away_team || made IS NOT NULL
    GROUP BY ALL
)
WINDOW career AS (PARTITION BY player ORDER BY game_date, home_team, away_team)
