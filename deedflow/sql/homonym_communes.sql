-- Names standing for two or more places in the fact.
SELECT commune,
       CAST(count(DISTINCT (code_departement, code_commune)) AS BIGINT) AS places,
       list_sort(list_distinct(list(code_departement))) AS departments
FROM fact
WHERE commune IS NOT NULL
GROUP BY commune
HAVING count(DISTINCT (code_departement, code_commune)) >= 2
