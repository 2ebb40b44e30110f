-- The staged plays with a typed clock.
SELECT row_id, game_date, home_team, away_team, team, quarter_no,
       CASE WHEN regexp_full_match(time_remaining, '[0-9]{1,2}:[0-5][0-9](\.[0-9])?') THEN
           CAST(60 * TRY_CAST(split_part(time_remaining, ':', 1) AS INTEGER)
                + TRY_CAST(split_part(time_remaining, ':', 2) AS DECIMAL(3, 1)) AS DECIMAL(5, 1))
       END AS clock,
       home_action, away_action, home_score, away_score
FROM staged_plays
