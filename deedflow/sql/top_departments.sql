-- The 20 departments with the highest median price per m2.
SELECT code_departement, CAST(count(valeur_fonciere) AS BIGINT) AS nb_transactions,
       CAST(quantile_cont(CAST(valeur_fonciere AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_median,
       CAST(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_m2_median,
       CAST(quantile_cont(CAST(surface_reelle_bati AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS surface_mediane
FROM filtered WHERE code_departement IS NOT NULL
GROUP BY code_departement
ORDER BY prix_m2_median DESC, code_departement
LIMIT 20
