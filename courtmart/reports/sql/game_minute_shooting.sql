-- Shooting by the whole minutes left in each quarter.
-- uses: fact_shots, dim_time
SELECT season, quarter_no, clock_seconds // 60 AS minutes_left, count(*) AS attempts,
       count(*) FILTER (made) AS makes, makes / attempts AS fg_pct,
       count(*) FILTER (shot_value = 3) / attempts AS three_share, avg(distance) AS mean_distance
FROM fact_shots JOIN dim_time USING (quarter_no, clock)
GROUP BY season, quarter_no, minutes_left
