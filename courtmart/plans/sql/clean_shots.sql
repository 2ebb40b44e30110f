-- The staged shots that have a quarter, typed.
SELECT row_id, game_date, home_team, away_team, player_team, player, quarter_no,
       CASE WHEN regexp_full_match(time_remaining, '[0-9]{1,2}:[0-5][0-9](\.[0-9])?') THEN
           CAST(60 * TRY_CAST(split_part(time_remaining, ':', 1) AS INTEGER)
                + TRY_CAST(split_part(time_remaining, ':', 2) AS DECIMAL(3, 1)) AS DECIMAL(5, 1))
       END AS clock,
       CAST(floor(clock + 0.5) AS INTEGER) AS clock_seconds,
       TRY_CAST(regexp_replace(x, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS x_pos,
       TRY_CAST(regexp_replace(y, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS y_pos,
       TRY_CAST(regexp_replace(distance, '[^0-9.-]', '', 'g') AS DOUBLE) + 0 AS distance,
       shot_value,
       CASE make_miss WHEN 'MAKE' THEN true WHEN 'MISS' THEN false END AS made
FROM staged_shots
WHERE quarter_no IS NOT NULL
