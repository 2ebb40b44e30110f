-- The rows that go into and come out of each cleaned table.
-- uses: stage_teams, clean_schedule, clean_teams, clean_rosters, clean_shots
SELECT 'schedule' AS table_name, (SELECT count(*) FROM staged_schedule) AS rows_read, count(*) AS rows_written
FROM clean_schedule
UNION ALL SELECT 'teams', (SELECT count(*) FROM stage_teams), count(*) FROM clean_teams
UNION ALL SELECT 'rosters', (SELECT count(*) FROM staged_rosters), count(*) FROM clean_rosters
UNION ALL SELECT 'shots', (SELECT count(*) FROM staged_shots), count(*) FROM clean_shots
