-- Shooting per franchise across all its codes.
-- uses: distinct_shots
SELECT franchise, count(DISTINCT player_team) AS codes_used, count(DISTINCT season) AS seasons,
       count(*) AS attempts, count(*) FILTER (made) AS makes, makes / attempts AS fg_pct
FROM (
    SELECT *, coalesce(
        (SELECT min(team_code) FROM team_names WHERE list_contains(franchise_codes, player_team)), player_team
    ) AS franchise
    FROM distinct_shots
    WHERE player_team IS NOT NULL
)
GROUP BY franchise
