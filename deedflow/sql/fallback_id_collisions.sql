-- Fallback row numbers equal to a real document id.
, ids AS (
    SELECT CASE WHEN identifiant_de_document IS NULL
                  OR identifiant_de_document IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a')
                THEN CAST(pos AS VARCHAR) ELSE identifiant_de_document END AS id,
           (identifiant_de_document IS NULL
                  OR identifiant_de_document IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN', 'None', 'n/a')) AS fb
    FROM numbered
)
SELECT id AS identifiant_de_document, CAST(count_if(NOT fb) AS BIGINT) AS real_lines,
       CAST(count_if(fb) AS BIGINT) AS fallback_lines
FROM ids GROUP BY id
HAVING count_if(NOT fb) > 0 AND count_if(fb) > 0
