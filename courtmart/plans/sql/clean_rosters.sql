-- The staged rosters with placeholders and types.
SELECT row_id, season,
       coalesce(nullif(team, 'NaN'), 'No Data') AS team,
       coalesce(nullif(jersey, 'NaN'), 'No Data') AS jersey,
       coalesce(nullif(player, 'NaN'), 'No Data') AS player,
       coalesce(nullif(pos, 'NaN'), 'No Data') AS pos,
       coalesce(nullif(height, 'NaN'), 'No Data') AS height,
       TRY_CAST(coalesce(regexp_replace(nullif(weight, 'NaN'), '[^0-9.]', '', 'g'), '-1') AS DECIMAL(5, 2)) AS weight,
       birth_date,
       coalesce(left(nullif(nationality, 'NaN'), 2), 'ND') AS nationality,
       coalesce(CASE WHEN experience = 'R' THEN 0
                     WHEN regexp_full_match(experience, '[0-9]+') THEN TRY_CAST(experience AS INTEGER)
                END, -1) AS experience,
       coalesce(nullif(college, 'NaN'), 'No College') AS college,
       nullif(staged_rosters.jersey, 'NaN') IS NOT NULL AS did_play
FROM staged_rosters
