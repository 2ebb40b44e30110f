-- Every run of at least eight unanswered points.
-- uses: usable_plays
WITH gains AS (
    SELECT *, greatest(home_score - greatest(max(home_score) OVER earlier, 0), 0) AS home_gain,
           greatest(away_score - greatest(max(away_score) OVER earlier, 0), 0) AS away_gain
    FROM usable_plays
    WINDOW earlier AS (
        PARTITION BY game_date, home_team, away_team ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), scoring AS (
    SELECT *, CASE WHEN away_gain = 0 THEN 'home' WHEN home_gain = 0 THEN 'away' ELSE 'both' END AS side
    FROM gains
    WHERE home_gain + away_gain > 0
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_date, home_team, away_team ORDER BY row_id)
              - row_number() OVER (PARTITION BY game_date, home_team, away_team, side ORDER BY row_id) AS stretch
    FROM scoring
)
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, game_date, home_team, away_team,
       if(side = 'home', home_team, away_team) AS scoring_team, count(*) AS scoring_plays,
       CAST(sum(home_gain + away_gain) AS BIGINT) AS points
FROM numbered
WHERE side <> 'both'
GROUP BY game_date, home_team, away_team, side, stretch
HAVING points >= 8
