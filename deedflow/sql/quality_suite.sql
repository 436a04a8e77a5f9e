-- The nine declared checks with failure counts.
, counts AS (
    SELECT 'not_null_staging_identifiant_de_document' AS check_name, 'staging' AS model, 'identifiant_de_document' AS column_name, count_if(identifiant_de_document IS NULL) AS failures FROM staged
    UNION ALL SELECT 'not_null_staging_date_mutation', 'staging', 'date_mutation', count_if(date_mutation IS NULL) FROM staged
    UNION ALL SELECT 'not_null_fact_valeur_fonciere', 'fact', 'valeur_fonciere', count_if(valeur_fonciere IS NULL) FROM fact
    UNION ALL SELECT 'not_null_aggregate_code_commune', 'aggregate', 'code_commune', count_if(code_commune IS NULL) FROM agg
    UNION ALL SELECT 'not_null_aggregate_annee', 'aggregate', 'annee', count_if(annee IS NULL) FROM agg
    UNION ALL SELECT 'not_null_aggregate_nb_transactions', 'aggregate', 'nb_transactions', count_if(nb_transactions IS NULL) FROM agg
    UNION ALL SELECT 'unique_staging_identifiant_de_document', 'staging', 'identifiant_de_document', count(*)
        FROM (SELECT identifiant_de_document FROM staged WHERE identifiant_de_document IS NOT NULL
              GROUP BY identifiant_de_document HAVING count(*) > 1)
    UNION ALL SELECT 'accepted_values_aggregate_annee', 'aggregate', 'annee', count(DISTINCT annee)
        FROM agg WHERE annee IS NOT NULL AND annee NOT IN (2020, 2021, 2022, 2023)
    UNION ALL SELECT 'expression_aggregate_nb_transactions', 'aggregate', 'nb_transactions', count_if(nb_transactions < 1) FROM agg
)
SELECT check_name, model, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
