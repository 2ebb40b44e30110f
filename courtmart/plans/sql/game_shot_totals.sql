-- The staged shots and makes per game and team.
SELECT game_date, home_team, away_team, player_team, count(*) AS shots, count(*) FILTER (make_miss = 'MAKE') AS makes
FROM staged_shots
GROUP BY ALL
