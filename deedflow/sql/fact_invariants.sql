-- Violations of the laws of the fact and aggregate.
, ids AS (
    SELECT count(*) AS n FROM fact GROUP BY identifiant_de_document
)
SELECT 'fact_id_unique' AS law, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations FROM ids
UNION ALL
SELECT 'houses_plus_flats', CAST(count_if(NOT coalesce(nb_maisons + nb_appartements = nb_transactions, false)) AS BIGINT) FROM agg
UNION ALL
SELECT 'counts_sum', CAST(CASE WHEN (SELECT coalesce(sum(nb_transactions), 0) FROM agg)
                                  <> (SELECT count_if(has_prix = 1) FROM fact) THEN 1 ELSE 0 END AS BIGINT)
UNION ALL
SELECT 'median_between', CAST(count_if(NOT coalesce(prix_min <= prix_median AND prix_median <= prix_max, false)) AS BIGINT) FROM agg
UNION ALL
SELECT 'band', CAST(count_if(prix_m2 < 500 OR prix_m2 > 30000) AS BIGINT) FROM fact
