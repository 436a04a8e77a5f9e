-- Headline figures of the default report filter.
SELECT CAST(count(*) AS BIGINT) AS nb_transactions,
       CAST(quantile_cont(CAST(valeur_fonciere AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_median,
       CAST(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_m2_median,
       CAST(count(DISTINCT commune) AS BIGINT) AS nb_communes
FROM filtered
