-- Deciles and quartiles of price per m2 per department and year, interpolated
-- exactly in decimals between the values at the two neighbouring ranks.
, value_ranks AS (
    SELECT code_departement, annee, CAST(prix_m2 AS DECIMAL(38,10)) AS v,
           row_number() OVER (PARTITION BY code_departement, annee ORDER BY prix_m2) - 1 AS r,
           count(*) OVER (PARTITION BY code_departement, annee) AS n
    FROM fact WHERE code_departement IS NOT NULL AND prix_m2 IS NOT NULL
), picked AS (
    SELECT code_departement, annee, any_value(n) AS n,
        max(CASE WHEN r = floor(CAST(0.1 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p10_lo,
        max(CASE WHEN r = ceil(CAST(0.1 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p10_hi,
        any_value(CAST(0.1 AS DECIMAL(5,4)) * (n - 1) - floor(CAST(0.1 AS DECIMAL(5,4)) * (n - 1))) AS p10_f,
        max(CASE WHEN r = floor(CAST(0.25 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p25_lo,
        max(CASE WHEN r = ceil(CAST(0.25 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p25_hi,
        any_value(CAST(0.25 AS DECIMAL(5,4)) * (n - 1) - floor(CAST(0.25 AS DECIMAL(5,4)) * (n - 1))) AS p25_f,
        max(CASE WHEN r = floor(CAST(0.5 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p50_lo,
        max(CASE WHEN r = ceil(CAST(0.5 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p50_hi,
        any_value(CAST(0.5 AS DECIMAL(5,4)) * (n - 1) - floor(CAST(0.5 AS DECIMAL(5,4)) * (n - 1))) AS p50_f,
        max(CASE WHEN r = floor(CAST(0.75 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p75_lo,
        max(CASE WHEN r = ceil(CAST(0.75 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p75_hi,
        any_value(CAST(0.75 AS DECIMAL(5,4)) * (n - 1) - floor(CAST(0.75 AS DECIMAL(5,4)) * (n - 1))) AS p75_f,
        max(CASE WHEN r = floor(CAST(0.9 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p90_lo,
        max(CASE WHEN r = ceil(CAST(0.9 AS DECIMAL(5,4)) * (n - 1)) THEN v END) AS p90_hi,
        any_value(CAST(0.9 AS DECIMAL(5,4)) * (n - 1) - floor(CAST(0.9 AS DECIMAL(5,4)) * (n - 1))) AS p90_f
    FROM value_ranks
    GROUP BY code_departement, annee
)
SELECT code_departement, annee, CAST(n AS BIGINT) AS nb_values,
       CAST(p10_lo + (p10_hi - p10_lo) * p10_f AS DOUBLE) AS p10,
       CAST(p25_lo + (p25_hi - p25_lo) * p25_f AS DOUBLE) AS p25,
       CAST(p50_lo + (p50_hi - p50_lo) * p50_f AS DOUBLE) AS p50,
       CAST(p75_lo + (p75_hi - p75_lo) * p75_f AS DOUBLE) AS p75,
       CAST(p90_lo + (p90_hi - p90_lo) * p90_f AS DOUBLE) AS p90
FROM picked
