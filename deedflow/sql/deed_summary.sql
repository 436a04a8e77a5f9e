-- Per staged document: lines, units, area, price and dates.
SELECT identifiant_de_document,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(count_if(type_local = 'Maison'), 0) AS BIGINT) AS houses,
       CAST(coalesce(count_if(type_local = 'Appartement'), 0) AS BIGINT) AS flats,
       CAST(sum(surface_reelle_bati) AS DECIMAL(38,0)) AS built_area,
       max(valeur_fonciere) AS price,
       CAST(count(DISTINCT valeur_fonciere) AS BIGINT) AS price_values,
       min(date_mutation) AS first_date,
       max(date_mutation) AS last_date
FROM staged
GROUP BY identifiant_de_document
