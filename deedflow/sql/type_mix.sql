-- Sales and share per property type.
SELECT type_local, CAST(count(*) AS BIGINT) AS nb_transactions,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM filtered GROUP BY type_local ORDER BY nb_transactions DESC, type_local
