-- Kept sales inside the price-per-m2 band, with their price per m2.
SELECT identifiant_de_document, valeur_fonciere, surface_reelle_bati, prix_m2
FROM fact
