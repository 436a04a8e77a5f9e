-- Typed price, areas, rooms and lots of every line.
SELECT source_name, line_no, valeur_fonciere, surface_reelle_bati, surface_terrain,
       nombre_pieces_principales, nombre_de_lots
FROM typed
