-- The fact as a batch load would leave it.
-- uses: fact_shots
SELECT * EXCLUDE (zone_id, season) FROM fact_shots
