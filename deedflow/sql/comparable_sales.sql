, candidates AS (
    SELECT s.source_file, s.identifiant_de_document, s.date_mutation, s.valeur_fonciere,
        s.code_departement, s.code_commune, s.code_voie,
        row_number() OVER (
            PARTITION BY s.source_file, s.identifiant_de_document, s.date_mutation, s.valeur_fonciere,
                s.code_departement, s.code_commune, s.code_voie
            ORDER BY abs(c.built_area - s.built_area), c.date_mutation DESC, c.built_area, c.valeur_fonciere
        ) AS position,
        s.built_area,
        c.date_mutation AS comparable_date, c.built_area AS comparable_area, c.valeur_fonciere AS comparable_price
    FROM homes s
    JOIN homes c ON c.code_departement = s.code_departement AND c.code_commune = s.code_commune AND c.kind = s.kind
    WHERE s.annee = 2023 AND c.annee < 2023
)
SELECT * REPLACE (CAST(position AS INTEGER) AS position) FROM candidates WHERE position <= 5
