, base AS (
    SELECT code_departement, kind, count(*) AS w, quantile_cont(CAST(prix_m2 AS DOUBLE), 0.5) AS b
    FROM homes WHERE annee = 2021 GROUP BY ALL
),
quarters AS (
    SELECT annee, trimestre, code_departement, kind, quantile_cont(CAST(prix_m2 AS DOUBLE), 0.5) AS m, count(*) AS n
    FROM homes GROUP BY ALL
)
SELECT annee, trimestre,
    100 * sum(w * m) / sum(w * b) AS indice,
    coalesce(sum(w), 0) / (SELECT sum(w) FROM base) AS coverage,
    CAST(sum(n) AS BIGINT) AS nb_transactions
FROM quarters
LEFT JOIN base ON base.kind = quarters.kind AND base.code_departement IS NOT DISTINCT FROM quarters.code_departement
GROUP BY annee, trimestre
