-- The cleaned shots with their zone, season and time of arrival.
-- uses: clean_shots, shot_zone
SELECT c.*, z.zone, s.loaded_at, CAST(year(c.game_date + INTERVAL 5 MONTH) AS INTEGER) AS season
FROM clean_shots c JOIN shot_zone z USING (row_id) JOIN staged_shots s USING (row_id)
