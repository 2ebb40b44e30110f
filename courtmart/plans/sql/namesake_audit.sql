-- The names with several birth dates, and their distinct shots.
-- uses: distinct_shots
SELECT player, count(DISTINCT birth_date) AS people, min(birth_date) AS first_birth, max(birth_date) AS last_birth,
       count(DISTINCT nullif(team, 'NaN')) AS teams,
       (SELECT count(*) FROM distinct_shots s WHERE s.player = r.player) AS shots
FROM staged_rosters r
WHERE player <> 'NaN'
GROUP BY player
HAVING people > 1
