-- Each season's shooting by team, division, conference and in all.
-- uses: fact_shots, dim_team
SELECT season,
       CASE grouping(conference, division, team)
            WHEN 0 THEN 'team' WHEN 1 THEN 'division' WHEN 3 THEN 'conference' ELSE 'all' END AS grain,
       conference, division, team, count(DISTINCT (game_date, home_team, away_team)) AS games,
       count(*) AS attempts, count(*) FILTER (made) AS makes,
       CAST(coalesce(sum(shot_value) FILTER (made), 0) AS BIGINT) AS points, makes / attempts AS fg_pct
FROM fact_shots JOIN dim_team ON team_abv = team
GROUP BY season, ROLLUP (conference, division, team)
