-- Null counts of the six required columns.
, counts AS (
    SELECT 'staging' AS model, 'identifiant_de_document' AS column_name, count_if(identifiant_de_document IS NULL) AS n FROM staged
    UNION ALL SELECT 'staging', 'date_mutation', count_if(date_mutation IS NULL) FROM staged
    UNION ALL SELECT 'fact', 'valeur_fonciere', count_if(valeur_fonciere IS NULL) FROM fact
    UNION ALL SELECT 'aggregate', 'code_commune', count_if(code_commune IS NULL) FROM agg
    UNION ALL SELECT 'aggregate', 'annee', count_if(annee IS NULL) FROM agg
    UNION ALL SELECT 'aggregate', 'nb_transactions', count_if(nb_transactions IS NULL) FROM agg
)
SELECT model, column_name, CAST(n AS BIGINT) AS failing_rows, CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
