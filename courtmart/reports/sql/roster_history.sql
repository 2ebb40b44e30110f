-- Each player's runs of consecutive seasons with one team.
SELECT player, team, min(season) AS first_season, max(season) AS last_season,
       min(loaded_at) AS first_seen, max(loaded_at) AS last_seen,
       last(jersey ORDER BY loaded_at, row_id) FILTER (jersey <> 'NaN') AS last_jersey
FROM (
    SELECT *, season - dense_rank() OVER (PARTITION BY player, team ORDER BY season) AS stint
    FROM staged_rosters
    WHERE season IS NOT NULL AND player <> 'NaN' AND team <> 'NaN'
)
GROUP BY player, team, stint
