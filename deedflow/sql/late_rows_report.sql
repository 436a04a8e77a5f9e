-- Staged lines dated outside their file's period.
, bounds AS (
    SELECT * FROM (VALUES ('2020_S2', DATE '2020-07-01', DATE '2020-12-31'),
                          ('2021', DATE '2021-01-01', DATE '2021-12-31'),
                          ('2022', DATE '2022-01-01', DATE '2022-12-31'),
                          ('2023', DATE '2023-01-01', DATE '2023-12-31'),
                          ('2024_S1', DATE '2024-01-01', DATE '2024-06-30')) AS b(source_file, first_day, last_day)
)
SELECT s.source_file, CAST(year(s.date_mutation) AS INTEGER) AS date_year, CAST(count(*) AS BIGINT) AS rows,
       min(s.date_mutation) AS earliest, max(s.date_mutation) AS latest
FROM staged s JOIN bounds b USING (source_file)
WHERE s.date_mutation < b.first_day OR s.date_mutation > b.last_day
GROUP BY s.source_file, year(s.date_mutation)
