-- Change of each municipality's median price per m2 against its previous year.
SELECT c.code_commune, c.commune, c.code_departement, c.annee, c.prix_m2_median,
       p.prix_m2_median AS previous_median,
       CASE WHEN c.prix_m2_median IS NOT NULL AND p.prix_m2_median IS NOT NULL AND p.prix_m2_median <> 0
            THEN (CAST(c.prix_m2_median AS DOUBLE) - p.prix_m2_median) / p.prix_m2_median * 100 END AS pct_change,
       c.nb_transactions
FROM agg c JOIN agg p
  ON c.code_commune IS NOT DISTINCT FROM p.code_commune
 AND c.commune IS NOT DISTINCT FROM p.commune
 AND c.code_departement IS NOT DISTINCT FROM p.code_departement
 AND c.annee = p.annee + 1
