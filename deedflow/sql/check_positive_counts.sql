-- Aggregate rows with fewer than one transaction.
SELECT code_commune, commune, code_departement, annee, nb_transactions
FROM agg
WHERE nb_transactions < 1
