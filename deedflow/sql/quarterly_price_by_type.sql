-- Quarterly median price per m2 and volume per property type.
SELECT annee, trimestre, type_local, CAST(count(*) AS BIGINT) AS nb_transactions,
       CAST(count(prix_m2) AS BIGINT) AS with_area,
       CAST(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_m2_median
FROM fact GROUP BY annee, trimestre, type_local ORDER BY annee, trimestre, type_local
