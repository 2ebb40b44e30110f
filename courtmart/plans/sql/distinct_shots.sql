-- The first copy of every shot, with its number of copies.
-- uses: classified_shots
SELECT row_id, season, game_date, home_team, away_team, player_team, player, quarter_no, clock, x_pos, y_pos,
       distance, shot_value, made, zone, count(*) OVER shot AS copies
FROM classified_shots
WINDOW shot AS (PARTITION BY game_date, home_team, away_team, player, quarter_no, clock, x_pos, y_pos)
QUALIFY row_number() OVER (shot ORDER BY loaded_at, row_id) = 1
