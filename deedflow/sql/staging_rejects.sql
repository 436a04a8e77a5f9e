-- Lines whose transfer date is missing or not a real date.
SELECT l.source_name, l.line_no, l.date_mutation AS raw_date,
       CASE WHEN l.date_mutation IS NULL
              OR l.date_mutation IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a')
            THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM mutation_lines AS l
JOIN typed AS t USING (source_name, line_no)
WHERE t.date_mutation IS NULL
