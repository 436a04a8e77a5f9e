-- Every line's document id, numbered by date text where the source has none.
SELECT
    source_name,
    line_no,
    CASE WHEN identifiant_de_document IS NULL
           OR identifiant_de_document IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a')
        THEN CAST(pos AS VARCHAR) ELSE identifiant_de_document END AS identifiant_de_document,
    (identifiant_de_document IS NULL
        OR identifiant_de_document IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a')) AS is_fallback
FROM numbered
