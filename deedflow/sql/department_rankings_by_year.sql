-- Departments ranked by median price per m2 within each year.
, med AS (
    SELECT annee, code_departement, CAST(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS prix_m2_median,
           CAST(count(*) AS BIGINT) AS nb_transactions
    FROM fact WHERE code_departement IS NOT NULL AND prix_m2 IS NOT NULL
    GROUP BY annee, code_departement
)
SELECT annee, code_departement, prix_m2_median, nb_transactions,
       CAST(rank() OVER (PARTITION BY annee ORDER BY prix_m2_median DESC) AS INTEGER) AS rank_in_year
FROM med
