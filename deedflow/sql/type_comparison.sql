-- Median prices and counts per property type.
SELECT type_local, CAST(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_m2_median,
       CAST(quantile_cont(CAST(valeur_fonciere AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_median,
       CAST(count(valeur_fonciere) AS BIGINT) AS nb_transactions
FROM filtered GROUP BY type_local ORDER BY type_local
