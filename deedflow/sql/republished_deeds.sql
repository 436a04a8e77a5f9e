-- Source ids found in two or more yearly files.
, with_id AS (
    SELECT * FROM mutation_lines
    WHERE NOT (identifiant_de_document IS NULL
               OR identifiant_de_document IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a'))
)
SELECT identifiant_de_document,
       list_sort(list_distinct(list(source_name))) AS files,
       list_sort(list_distinct(list(CASE WHEN valeur_fonciere IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a')
                                          THEN NULL ELSE valeur_fonciere END))) AS prices,
       CAST(count(*) AS BIGINT) AS lines
FROM with_id
GROUP BY identifiant_de_document
HAVING count(DISTINCT source_name) >= 2
