-- The four fields of every well-formed line of the team file.
WITH fields AS (
    SELECT line_no, line_text, regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS raw
    FROM team_lines
), records AS (
    SELECT line_no,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
            FOR field IN raw] AS value
    FROM fields
    WHERE len(raw) = 4 AND array_to_string(raw, ';') = line_text
)
SELECT line_no, value[1] AS column1, value[2] AS column2, value[3] AS column3, value[4] AS column4
FROM records
