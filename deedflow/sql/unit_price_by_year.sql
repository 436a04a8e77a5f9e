-- Median price per m2 per year.
SELECT annee, CAST(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_m2_median FROM filtered GROUP BY annee ORDER BY annee
