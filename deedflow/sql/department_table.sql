-- Display labels of the department ranking.
, top AS (
    SELECT code_departement, CAST(count(valeur_fonciere) AS BIGINT) AS nb_transactions,
           CAST(quantile_cont(CAST(valeur_fonciere AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_median,
           CAST(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_m2_median,
           CAST(quantile_cont(CAST(surface_reelle_bati AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS surface_mediane
    FROM filtered WHERE code_departement IS NOT NULL
    GROUP BY code_departement
    ORDER BY prix_m2_median DESC, code_departement
    LIMIT 20
)
SELECT code_departement AS departement,
       format('{:,}', nb_transactions) AS transactions,
       format('{:,}', CAST(trunc(prix_median) AS BIGINT)) || ' €' AS prix_median_label,
       format('{:,}', CAST(trunc(prix_m2_median) AS BIGINT)) || ' €/m²' AS prix_m2_label,
       coalesce(CAST(CAST(trunc(surface_mediane) AS BIGINT) AS VARCHAR) || ' m²', 'N/A') AS surface_label,
       prix_m2_median
FROM top
ORDER BY prix_m2_median DESC, departement
