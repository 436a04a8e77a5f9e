-- Aggregate years outside 2020-2023.
SELECT annee, CAST(count(*) AS BIGINT) AS n
FROM agg
WHERE annee IS NOT NULL AND annee NOT IN (2020, 2021, 2022, 2023)
GROUP BY annee
