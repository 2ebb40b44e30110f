-- The first 1,315 distinct, fully named games.
SELECT CAST(row_number() OVER (ORDER BY game_date, home_team, away_team) AS INTEGER) AS game_no,
       game_date, home_team, away_team
FROM (SELECT DISTINCT game_date, home_team, away_team FROM staged_schedule)
WHERE game_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
QUALIFY game_no <= 1315
