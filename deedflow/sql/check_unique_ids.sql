-- Document ids on two or more staged lines.
SELECT identifiant_de_document, CAST(count(*) AS BIGINT) AS n
FROM staged
WHERE identifiant_de_document IS NOT NULL
GROUP BY identifiant_de_document
HAVING count(*) > 1
