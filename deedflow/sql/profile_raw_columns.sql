-- Missing and distinct values per file and raw column.
, profiled AS (
    SELECT source_name, line_no, identifiant_de_document, reference_document, no_disposition, date_mutation, nature_mutation, valeur_fonciere, no_voie, btq, type_de_voie, code_voie, voie, code_postal, commune, code_departement, code_commune, prefixe_de_section, section, no_plan, code_type_local, type_local, identifiant_local, surface_reelle_bati, nombre_pieces_principales, surface_terrain, nature_culture, nature_culture_speciale, nombre_de_lots, code_service_ch, no_volume, surface_carrez_du_1er_lot FROM mutation_lines
), long AS (
    FROM profiled UNPIVOT INCLUDE NULLS (value FOR column_name IN (identifiant_de_document, reference_document, no_disposition, date_mutation, nature_mutation, valeur_fonciere, no_voie, btq, type_de_voie, code_voie, voie, code_postal, commune, code_departement, code_commune, prefixe_de_section, section, no_plan, code_type_local, type_local, identifiant_local, surface_reelle_bati, nombre_pieces_principales, surface_terrain, nature_culture, nature_culture_speciale, nombre_de_lots, code_service_ch, no_volume, surface_carrez_du_1er_lot))
), marked AS (
    SELECT source_name, column_name, value,
           value IS NULL OR value IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') AS missing
    FROM long
)
SELECT source_name, column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(missing) AS BIGINT) AS missing,
       CAST(count_if(value IS NOT NULL AND missing) AS BIGINT) AS null_tokens,
       CAST(count(DISTINCT CASE WHEN NOT missing THEN value END) AS BIGINT) AS distinct_values,
       CAST(max(CASE WHEN NOT missing THEN length(value) END) AS INTEGER) AS max_length
FROM marked
GROUP BY source_name, column_name
