-- Each game's latest scored play, and its number of plays.
SELECT game_date, home_team, away_team, row_id AS last_row_id, quarter_no, time_remaining, home_score, away_score,
       count(DISTINCT row_id) OVER game AS plays, max(loaded_at) OVER game AS updated_at
FROM staged_plays
WHERE game_date || home_team || away_team || home_score || away_score IS NOT NULL
WINDOW game AS (PARTITION BY game_date, home_team, away_team)
QUALIFY row_number() OVER (game ORDER BY row_id DESC) = 1
