-- Residential sales per deed and sales of single homes; continues the WITH list
-- of the fact.
, distinct_lines AS (
    SELECT * EXCLUDE (line_no), min(line_no) AS line_no FROM mutation_lines GROUP BY ALL
),
source_ids AS (
    SELECT source_name, line_no,
        CASE WHEN identifiant_de_document IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a')
            THEN NULL ELSE identifiant_de_document END AS source_id
    FROM distinct_lines
),
last_files AS (
    SELECT source_id, max(source_name) AS last_file FROM source_ids WHERE source_id IS NOT NULL GROUP BY source_id
),
deeds AS (
    SELECT source_file, source_id AS identifiant_de_document, date_mutation, valeur_fonciere,
        code_departement, code_commune, code_voie,
        CAST(year(date_mutation) AS INTEGER) AS annee,
        CAST(count_if(type_local = 'Maison') AS BIGINT) AS houses,
        CAST(count_if(type_local = 'Appartement') AS BIGINT) AS flats,
        CAST(sum(surface_reelle_bati) AS DECIMAL(38,0)) AS built_area
    FROM sales
    JOIN source_ids USING (source_name, line_no)
    LEFT JOIN last_files USING (source_id)
    WHERE source_id IS NULL OR source_name = last_file
    GROUP BY source_file, source_id, date_mutation, valeur_fonciere, code_departement, code_commune, code_voie
),
deed_sales AS (
    SELECT *,
        CASE WHEN built_area > 0
            THEN CAST(CAST(((CAST(valeur_fonciere AS HUGEINT) * 10000000) // CAST(built_area AS HUGEINT) + 5) // 10
                       AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6))
        END AS prix_m2
    FROM deeds
    WHERE built_area IS NULL OR built_area = 0
       OR (built_area > 0 AND valeur_fonciere BETWEEN 500 * built_area AND 30000 * built_area)
),
homes AS (
    SELECT *, CASE WHEN houses = 1 THEN 'house' ELSE 'flat' END AS kind, CAST(quarter(date_mutation) AS INTEGER) AS trimestre
    FROM deed_sales
    WHERE houses + flats = 1 AND built_area > 0
)
