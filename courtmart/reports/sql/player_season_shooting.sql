-- Each player's season line, median distance and expected makes.
-- uses: distinct_shots
SELECT player, season, count(*) AS attempts, count(*) FILTER (made) AS makes,
       count(*) FILTER (made AND shot_value = 3) AS threes_made, (makes + threes_made / 2) / attempts AS efg_pct,
       median(distance) AS median_distance, sum(zone_rate) AS expected_makes
FROM (
    SELECT *, avg(CAST(made AS INTEGER)) OVER (PARTITION BY season, zone) AS zone_rate
    FROM distinct_shots
    WHERE player IS NOT NULL AND season IS NOT NULL AND made IS NOT NULL
)
GROUP BY player, season
