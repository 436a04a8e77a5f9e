-- Staging, residential sales, id ranking and the fact, written as plain SQL
-- over the table mutation_lines.  Query files continue this WITH list.
WITH lines AS (
    SELECT *,
        CASE WHEN date_mutation IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE date_mutation END AS date_key
    FROM mutation_lines
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY date_key ASC NULLS LAST, source_name, line_no) AS pos
    FROM lines
),
typed AS (
    SELECT
        CASE WHEN identifiant_de_document IS NULL OR identifiant_de_document IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a')
            THEN CAST(pos AS VARCHAR) ELSE identifiant_de_document END AS identifiant_de_document,
        CASE WHEN reference_document IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE reference_document END AS reference_document,
        CASE WHEN no_disposition IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE no_disposition END AS no_disposition,
        CAST(CASE WHEN regexp_full_match(date_key, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date_key, '%d/%m/%Y') END AS DATE) AS date_mutation,
        CASE WHEN nature_mutation IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE nature_mutation END AS nature_mutation,
        CASE WHEN regexp_full_match(replace(valeur_fonciere, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(valeur_fonciere, ',', '.') AS DECIMAL(38,0)) END AS valeur_fonciere,
        CASE WHEN no_voie IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE no_voie END AS no_voie,
        CASE WHEN btq IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE btq END AS btq,
        CASE WHEN type_de_voie IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE type_de_voie END AS type_de_voie,
        CASE WHEN code_voie IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE code_voie END AS code_voie,
        CASE WHEN voie IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE voie END AS voie,
        CASE WHEN code_postal IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE code_postal END AS code_postal,
        CASE WHEN commune IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE commune END AS commune,
        CASE WHEN code_departement IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE code_departement END AS code_departement,
        CASE WHEN code_commune IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE code_commune END AS code_commune,
        CASE WHEN prefixe_de_section IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE prefixe_de_section END AS prefixe_de_section,
        CASE WHEN section IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE section END AS section,
        CASE WHEN no_plan IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE no_plan END AS no_plan,
        CASE WHEN code_type_local IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE code_type_local END AS code_type_local,
        CASE WHEN type_local IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE type_local END AS type_local,
        CASE WHEN identifiant_local IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE identifiant_local END AS identifiant_local,
        CASE WHEN regexp_full_match(replace(surface_reelle_bati, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(surface_reelle_bati, ',', '.') AS DECIMAL(38,0)) END AS surface_reelle_bati,
        CASE WHEN regexp_full_match(nombre_pieces_principales, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nombre_pieces_principales AS DECIMAL(38,0)) END AS nombre_pieces_principales,
        CASE WHEN regexp_full_match(replace(surface_terrain, ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(surface_terrain, ',', '.') AS DECIMAL(38,0)) END AS surface_terrain,
        CASE WHEN nature_culture IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE nature_culture END AS nature_culture,
        CASE WHEN nature_culture_speciale IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a') THEN NULL ELSE nature_culture_speciale END AS nature_culture_speciale,
        CASE WHEN regexp_full_match(nombre_de_lots, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nombre_de_lots AS DECIMAL(38,0)) END AS nombre_de_lots,
        CASE WHEN regexp_matches(source_name, '[0-9]{4}-[sS][12]([^0-9A-Za-z]|$)')
            THEN regexp_extract(source_name, '([0-9]{4})', 1) || '_' || upper(regexp_extract(source_name, '[0-9]{4}-([sS][12])', 1))
            ELSE regexp_extract(source_name, '([0-9]{4})', 1) END AS source_file,
        source_name,
        line_no
    FROM numbered
),
staged AS (
    SELECT * FROM typed WHERE date_mutation IS NOT NULL
),
sales AS (
    SELECT * FROM staged
    WHERE nature_mutation = 'Vente'
      AND valeur_fonciere > 1000 AND valeur_fonciere < 50000000
      AND type_local IN ('Maison', 'Appartement')
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY identifiant_de_document
        ORDER BY surface_reelle_bati DESC NULLS LAST, source_name, line_no) AS rn
    FROM sales
),
kept AS (
    SELECT * FROM ranked WHERE rn = 1
),
fact AS (
    SELECT
        identifiant_de_document,
        date_mutation,
        CAST(year(date_mutation) AS INTEGER) AS annee,
        CAST(month(date_mutation) AS INTEGER) AS mois,
        CAST(quarter(date_mutation) AS INTEGER) AS trimestre,
        nature_mutation,
        valeur_fonciere,
        code_postal,
        commune,
        code_departement,
        code_commune,
        type_local,
        surface_reelle_bati,
        nombre_pieces_principales,
        surface_terrain,
        nombre_de_lots,
        CASE WHEN surface_reelle_bati > 0
            THEN CAST(CAST(((CAST(valeur_fonciere AS HUGEINT) * 10000000) // CAST(surface_reelle_bati AS HUGEINT) + 5) // 10
                       AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6))
        END AS prix_m2,
        CASE WHEN valeur_fonciere > 0 THEN 1 ELSE 0 END AS has_prix,
        CASE WHEN surface_reelle_bati > 0 THEN 1 ELSE 0 END AS has_surface,
        source_file
    FROM kept
    WHERE surface_reelle_bati IS NULL
       OR surface_reelle_bati = 0
       OR (surface_reelle_bati > 0
           AND valeur_fonciere >= 500 * surface_reelle_bati
           AND valeur_fonciere <= 30000 * surface_reelle_bati)
),
agg AS (
    SELECT
        code_commune, commune, code_departement, annee,
        CAST(count(*) AS BIGINT) AS nb_transactions,
        CAST(round(quantile_cont(CAST(valeur_fonciere AS DECIMAL(38,10)), 0.5)) AS BIGINT) AS prix_median,
        CAST(round(avg(CAST(valeur_fonciere AS DOUBLE))) AS BIGINT) AS prix_moyen,
        CAST(min(valeur_fonciere) AS BIGINT) AS prix_min,
        CAST(max(valeur_fonciere) AS BIGINT) AS prix_max,
        CAST(round(quantile_cont(CAST(prix_m2 AS DECIMAL(38,10)), 0.5)) AS BIGINT) AS prix_m2_median,
        CAST(round(avg(CAST(prix_m2 AS DOUBLE))) AS BIGINT) AS prix_m2_moyen,
        round(quantile_cont(CAST(surface_reelle_bati AS DECIMAL(38,10)), 0.5), 1) AS surface_mediane,
        round(avg(CAST(surface_reelle_bati AS DOUBLE)), 1) AS surface_moyenne,
        CAST(count_if(type_local = 'Maison') AS BIGINT) AS nb_maisons,
        CAST(count_if(type_local = 'Appartement') AS BIGINT) AS nb_appartements
    FROM fact
    WHERE has_prix = 1
    GROUP BY code_commune, commune, code_departement, annee
),
filtered AS (
    SELECT * FROM fact
    WHERE annee IS NOT NULL
      AND type_local IN ('Maison', 'Appartement')
      AND prix_m2 IS NOT NULL AND prix_m2 > 0
)
