-- The yearly lines tagged with their period.
SELECT t.source_file, l.*
FROM mutation_lines AS l
JOIN (SELECT source_name, line_no, source_file FROM typed) AS t USING (source_name, line_no)
