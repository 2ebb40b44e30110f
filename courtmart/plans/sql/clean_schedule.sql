-- The staged schedule with placeholders in its missing texts.
SELECT row_id, load_id, game_date,
       coalesce(nullif(home_team, 'NaN'), 'No Data') AS home_team,
       coalesce(nullif(away_team, 'NaN'), 'No Data') AS away_team,
       coalesce(nullif(arena, 'NaN'), 'No Data') AS arena,
       coalesce(nullif(city, 'NaN'), 'No Data') AS city,
       coalesce(nullif(arena_state, 'NaN'), 'No Data') AS arena_state,
       coalesce(nullif(game_type, 'NaN'), 'No Data') AS game_type
FROM staged_schedule
