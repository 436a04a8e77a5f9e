-- Municipality-years fit for ranking.
SELECT code_commune, commune, code_departement, annee, nb_transactions, prix_m2_median
FROM agg
WHERE annee IS NOT NULL AND nb_transactions > 100
  AND prix_m2_median IS NOT NULL AND prix_m2_median > 0 AND prix_m2_median < 20000
  AND (commune IS NULL OR commune NOT IN ('LUNERAY', 'CAULNES', 'LONGUEIL ANNEL'))
