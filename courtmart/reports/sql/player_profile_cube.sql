-- Shooting for every combination of position, nationality and zone.
-- uses: fact_shots, dim_player
SELECT pos, nationality, zone, count(DISTINCT player) AS players, count(*) AS attempts,
       count(*) FILTER (made) AS makes, makes / attempts AS fg_pct, avg(distance) AS mean_distance
FROM fact_shots JOIN dim_player USING (player)
GROUP BY CUBE (pos, nationality, zone)
HAVING attempts > 0
