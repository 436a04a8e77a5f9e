-- Groups of exactly repeated lines within a file.
SELECT source_name, min(line_no) AS first_line_no, CAST(count(*) AS BIGINT) AS copies,
       NOT (identifiant_de_document IS NULL
           OR identifiant_de_document IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a')) AS has_id
FROM mutation_lines
GROUP BY source_name, identifiant_de_document, reference_document, no_disposition, date_mutation, nature_mutation, valeur_fonciere, no_voie, btq, type_de_voie, code_voie, voie, code_postal, commune, code_departement, code_commune, prefixe_de_section, section, no_plan, code_type_local, type_local, identifiant_local, surface_reelle_bati, nombre_pieces_principales, surface_terrain, nature_culture, nature_culture_speciale, nombre_de_lots, code_service_ch, no_volume, surface_carrez_du_1er_lot
HAVING count(*) >= 2
