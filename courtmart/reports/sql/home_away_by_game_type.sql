-- Each team's shooting at home and away per type of game.
-- uses: fact_shots, dim_match
SELECT team, game_type,
       count(*) FILTER (team = home_team) AS home_attempts,
       count(*) FILTER (team = home_team AND made) AS home_makes,
       count(*) FILTER (team <> home_team) AS away_attempts,
       count(*) FILTER (team <> home_team AND made) AS away_makes,
       home_makes / nullif(home_attempts, 0) - away_makes / nullif(away_attempts, 0) AS home_edge
FROM fact_shots JOIN dim_match USING (game_date, home_team, away_team)
WHERE team IN (home_team, away_team)
GROUP BY team, game_type
