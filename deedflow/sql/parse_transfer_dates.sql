-- Day-first transfer dates of every line.
SELECT l.source_name, l.line_no, l.date_mutation AS raw_date, t.date_mutation
FROM mutation_lines AS l
JOIN typed AS t USING (source_name, line_no)
