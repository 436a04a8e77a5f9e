-- Why each staged line did not become a fact row.
SELECT source_file, identifiant_de_document,
    CASE WHEN nature_mutation IS NULL OR nature_mutation <> 'Vente' THEN 'not_sale'
         WHEN valeur_fonciere IS NULL OR valeur_fonciere <= 1000 OR valeur_fonciere >= 50000000 THEN 'price_out_of_bounds'
         ELSE 'not_residential' END AS reason
FROM staged
WHERE NOT coalesce(nature_mutation = 'Vente' AND valeur_fonciere > 1000 AND valeur_fonciere < 50000000
                   AND type_local IN ('Maison', 'Appartement'), false)
UNION ALL
SELECT source_file, identifiant_de_document,
    CASE WHEN rn > 1 THEN 'duplicate_id' ELSE 'unit_price_band' END AS reason
FROM ranked
WHERE rn > 1
   OR NOT (surface_reelle_bati IS NULL OR surface_reelle_bati = 0
           OR (surface_reelle_bati > 0 AND valeur_fonciere >= 500 * surface_reelle_bati
               AND valeur_fonciere <= 30000 * surface_reelle_bati))
