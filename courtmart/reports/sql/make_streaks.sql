-- Each player's streaks of makes and misses.
-- uses: distinct_shots
WITH ordered AS (
    SELECT player, made, row_number() OVER career AS shot_no, lag(made) OVER career AS made_before
    FROM distinct_shots
    WHERE player || game_date || home_team || away_team || clock || made IS NOT NULL
    WINDOW career AS (PARTITION BY player ORDER BY game_date, home_team, away_team, quarter_no, clock DESC, row_id)
), numbered AS (
    SELECT *, count(*) FILTER (made IS DISTINCT FROM made_before) OVER (PARTITION BY player ORDER BY shot_no) AS streak
    FROM ordered
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY player, streak) AS streak_length FROM numbered
)
SELECT player, count(*) AS attempts, max(streak) AS streaks,
       max(if(made, streak_length, 0)) AS longest_makes, max(if(made, 0, streak_length)) AS longest_misses,
       avg(CAST(made AS INTEGER)) FILTER (made_before) AS pct_after_make
FROM sized
GROUP BY player
