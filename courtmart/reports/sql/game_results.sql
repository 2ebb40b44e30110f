-- Each game's last score, winner, lead changes and largest leads.
-- uses: usable_plays
WITH led AS (
    SELECT *, lag(nullif(sign(margin), 0) IGNORE NULLS) OVER (
        PARTITION BY game_date, home_team, away_team ORDER BY row_id
    ) AS leader_before
    FROM usable_plays
)
SELECT game_date, home_team, away_team, count(*) AS plays,
       arg_max(home_score, row_id) AS home_score, arg_max(away_score, row_id) AS away_score,
       CASE sign(arg_max(margin, row_id)) WHEN 1 THEN home_team WHEN -1 THEN away_team END AS winner,
       max(quarter_no) AS periods, count(*) FILTER (margin * leader_before < 0) AS lead_changes,
       greatest(max(margin), 0) AS home_best_lead, greatest(max(-margin), 0) AS away_best_lead
FROM led
GROUP BY game_date, home_team, away_team
