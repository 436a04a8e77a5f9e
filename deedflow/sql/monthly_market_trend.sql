-- Monthly sales and median prices.
SELECT annee, mois, CAST(count(*) AS BIGINT) AS nb_transactions,
       CAST(quantile_cont(CAST(valeur_fonciere AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_median,
       CAST(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_m2_median
FROM fact GROUP BY annee, mois ORDER BY annee, mois
