-- How many cleaned rows break each of the warehouse's rules.
-- uses: clean_teams, clean_schedule, clean_rosters, clean_shots, unmatched_shots
WITH shots AS (
    SELECT c.*, no_match, no_player, no_team FROM clean_shots c LEFT JOIN unmatched_shots USING (row_id)
), verdicts (rule_name, rows_checked, violations) AS (
    SELECT 'team_abv_not_null', count(*), count(*) - count(team_abv) FROM clean_teams
    UNION ALL SELECT 'team_abv_unique', count(*), count(team_abv) - count(DISTINCT team_abv) FROM clean_teams
    UNION ALL SELECT 'team_abv_length', count(*), count(*) FILTER (length(nullif(team_abv, 'No Data')) > 3)
              FROM clean_teams
    UNION ALL SELECT 'match_unique', count(*), count(*) - count(DISTINCT (load_id, game_date, home_team, away_team))
              FROM clean_schedule
    UNION ALL SELECT 'arena_length', count(*), count(*) FILTER (length(arena) > 255) FROM clean_schedule
    UNION ALL SELECT 'pos_length', count(*), count(*) FILTER (length(nullif(pos, 'No Data')) > 5) FROM clean_rosters
    UNION ALL SELECT 'college_length', count(*), count(*) FILTER (length(college) > 255) FROM clean_rosters
    UNION ALL SELECT 'player_length', count(*), count(*) FILTER (length(player) > 255) FROM shots
    UNION ALL SELECT 'match_exists', count(*), count(game_date || home_team || away_team) FILTER (no_match) FROM shots
    UNION ALL SELECT 'player_exists', count(*), count(player) FILTER (no_player) FROM shots
    UNION ALL SELECT 'team_exists', count(*), count(player_team) FILTER (no_team) FROM shots
)
SELECT *, violations = 0 AS passed FROM verdicts
