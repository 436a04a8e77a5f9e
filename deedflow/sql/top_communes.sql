-- The 15 names with the highest median of yearly median prices per m2.
SELECT commune, CAST(quantile_cont(CAST(prix_m2_median AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_m2_median
FROM agg
WHERE annee IS NOT NULL AND nb_transactions > 100
  AND prix_m2_median IS NOT NULL AND prix_m2_median > 0 AND prix_m2_median < 20000
  AND commune IS NOT NULL AND commune NOT IN ('LUNERAY', 'CAULNES', 'LONGUEIL ANNEL')
GROUP BY commune
ORDER BY prix_m2_median DESC, commune
LIMIT 15
