-- Lines read per loaded yearly file.
, distinct_lines AS (
    SELECT source_name, count(*) AS n
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM mutation_lines)
    GROUP BY source_name
)
SELECT m.source_name,
       CAST(count(*) AS BIGINT) AS lines_read,
       CAST(any_value(d.n) AS BIGINT) AS distinct_lines,
       min(m.line_no) AS first_line_no,
       max(m.line_no) AS last_line_no
FROM mutation_lines m JOIN distinct_lines d USING (source_name)
GROUP BY m.source_name
