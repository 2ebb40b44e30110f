-- The ten players with the most makes in each season and zone.
-- uses: fact_shots
SELECT season, zone,
       CAST(row_number() OVER (PARTITION BY season, zone ORDER BY makes DESC, attempts, player) AS INTEGER) AS place,
       player, attempts, makes, makes / attempts AS fg_pct
FROM (SELECT season, zone, player, count(*) AS attempts, count(*) FILTER (made) AS makes FROM fact_shots GROUP BY ALL)
WHERE makes > 0
QUALIFY place <= 10
