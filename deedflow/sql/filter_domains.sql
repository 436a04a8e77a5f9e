-- Years and departments offered as report filters.
SELECT 'year' AS kind, CAST(annee AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY annee) AS INTEGER) AS position
FROM (SELECT DISTINCT annee FROM fact WHERE annee IS NOT NULL)
UNION ALL
SELECT 'department', code_departement,
       CAST(row_number() OVER (ORDER BY code_departement) AS INTEGER)
FROM (SELECT DISTINCT code_departement FROM fact WHERE code_departement IS NOT NULL)
