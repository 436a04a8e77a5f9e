-- Filtered sales per year.
SELECT annee, CAST(count(*) AS BIGINT) AS nb_transactions FROM filtered GROUP BY annee ORDER BY annee
