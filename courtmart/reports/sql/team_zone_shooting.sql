-- Each team's shooting from each zone.
-- uses: fact_shots, dim_team
SELECT team, zone, team_name, count(*) AS attempts, count(*) FILTER (made) AS makes, makes / attempts AS fg_pct,
       CAST(coalesce(sum(shot_value) FILTER (made), 0) AS BIGINT) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY team) AS attempt_share
FROM fact_shots JOIN dim_team ON team_abv = team
GROUP BY team, zone, team_name
