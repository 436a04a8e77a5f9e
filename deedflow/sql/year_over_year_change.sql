-- Median price change of the latest year against the year before.
, cy AS (
    SELECT coalesce(max(annee), 2023) AS current_year FROM fact
), med AS (
    SELECT annee, CAST(quantile_cont(CAST(valeur_fonciere AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS v, CAST(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5) AS DOUBLE) AS m
    FROM filtered GROUP BY annee
), wide AS (
    SELECT cy.current_year, c.v AS cv, c.m AS cm, p.v AS pv, p.m AS pm
    FROM cy LEFT JOIN med c ON c.annee = cy.current_year LEFT JOIN med p ON p.annee = cy.current_year - 1
), long AS (
    SELECT 'valeur_fonciere' AS measure, current_year, cv AS cur, pv AS prev FROM wide
    UNION ALL SELECT 'prix_m2', current_year, cm, pm FROM wide
)
SELECT measure, CAST(current_year AS INTEGER) AS current_year, CAST(current_year - 1 AS INTEGER) AS previous_year,
       cur AS current_value, prev AS previous_value,
       CASE WHEN cur IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN (cur - prev) / prev * 100 END AS pct_change,
       CASE WHEN cur IS NOT NULL AND prev IS NOT NULL AND prev <> 0
            THEN printf('%+.1f%% vs %d', (cur - prev) / prev * 100, current_year - 1) END AS label
FROM long
