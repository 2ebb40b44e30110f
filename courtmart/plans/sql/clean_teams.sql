-- The team file with named columns.
-- uses: stage_teams
SELECT line_no, column1 AS team_name, column2 AS team_abv, column3 AS conference, column4 AS division
FROM stage_teams
