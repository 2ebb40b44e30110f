-- The court zone of every cleaned shot.
-- uses: clean_shots
SELECT row_id, x_pos, y_pos, distance,
       CASE WHEN y_pos < 14 AND distance >= 22 AND x_pos < 25 THEN 'Left Corner 3'
            WHEN y_pos < 14 AND distance >= 22 THEN 'Right Corner 3'
            WHEN y_pos >= 14 AND distance >= 23.75 THEN 'Center 3'
            WHEN x_pos BETWEEN 15 AND 33 AND y_pos < 19 THEN 'In the Paint'
            WHEN y_pos > 47 THEN 'Backcourt'
            WHEN x_pos < 15 THEN 'Left Middy'
            WHEN x_pos > 33 THEN 'Right Middy'
            ELSE 'Center Middy' END AS zone
FROM clean_shots
