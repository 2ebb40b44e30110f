-- What becomes of the shots that arrived on each day.
-- uses: unmatched_shots, fact_shots
SELECT load_date, count(*) AS rows_read,
       count(*) FILTER (fate = 'incomplete') AS incomplete, count(*) FILTER (fate = 'unmatched') AS unmatched,
       count(*) FILTER (fate = 'duplicate') AS duplicates, count(*) FILTER (fate = 'inserted') AS inserted
FROM (
    SELECT CAST(loaded_at AS DATE) AS load_date,
           CASE WHEN quarter_no IS NULL THEN 'incomplete'
                WHEN row_id IN (SELECT row_id FROM unmatched_shots) THEN 'unmatched'
                WHEN row_id IN (SELECT row_id FROM fact_shots) THEN 'inserted'
                ELSE 'duplicate' END AS fate
    FROM staged_shots
)
GROUP BY load_date
