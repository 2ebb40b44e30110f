-- Each team's shots per two-foot cell, with the accuracy over nine cells.
-- uses: distinct_shots
WITH cells AS (
    SELECT player_team, CAST(floor(x_pos / 2) AS BIGINT) AS cell_x, CAST(floor(y_pos / 2) AS BIGINT) AS cell_y,
           count(*) AS attempts, count(*) FILTER (made) AS makes
    FROM distinct_shots
    WHERE player_team IS NOT NULL AND x_pos IS NOT NULL AND y_pos IS NOT NULL AND made IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, sum(near.makes) / sum(near.attempts) AS smooth_pct
FROM cells own JOIN cells near
  ON near.player_team = own.player_team AND abs(near.cell_x - own.cell_x) <= 1 AND abs(near.cell_y - own.cell_y) <= 1
GROUP BY ALL
