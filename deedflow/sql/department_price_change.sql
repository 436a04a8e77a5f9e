-- Change of each department's median price per m2 against its previous year.
, dept_stats AS (
SELECT
    code_departement, annee,
    CAST(count(*) AS BIGINT) AS nb_transactions,
    CAST(round(quantile_cont(CAST(valeur_fonciere AS DECIMAL(38,10)), 0.5)) AS BIGINT) AS prix_median,
    CAST(round(avg(CAST(valeur_fonciere AS DOUBLE))) AS BIGINT) AS prix_moyen,
    CAST(min(valeur_fonciere) AS BIGINT) AS prix_min,
    CAST(max(valeur_fonciere) AS BIGINT) AS prix_max,
    CAST(round(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5)) AS BIGINT) AS prix_m2_median,
    CAST(round(avg(CAST(prix_m2 AS DOUBLE))) AS BIGINT) AS prix_m2_moyen,
    round(quantile_cont(CAST(surface_reelle_bati AS DECIMAL(38,10)), 0.5), 1) AS surface_mediane,
    round(avg(CAST(surface_reelle_bati AS DOUBLE)), 1) AS surface_moyenne,
    CAST(count_if(type_local = 'Maison') AS BIGINT) AS nb_maisons,
    CAST(count_if(type_local = 'Appartement') AS BIGINT) AS nb_appartements
FROM fact
WHERE has_prix = 1
GROUP BY code_departement, annee
)
SELECT c.code_departement, c.annee, c.prix_m2_median, p.prix_m2_median AS previous_median,
       CASE WHEN c.prix_m2_median IS NOT NULL AND p.prix_m2_median IS NOT NULL AND p.prix_m2_median <> 0
            THEN (CAST(c.prix_m2_median AS DOUBLE) - p.prix_m2_median) / p.prix_m2_median * 100 END AS pct_change,
       c.nb_transactions
FROM dept_stats c JOIN dept_stats p
  ON c.code_departement IS NOT DISTINCT FROM p.code_departement
 AND c.annee = p.annee + 1
