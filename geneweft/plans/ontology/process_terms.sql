-- The distinct biological processes, each with its least name.
-- uses: ontology_terms
SELECT go_id, min(name) AS go_term
FROM ontology_terms
WHERE namespace = 'biological_process'
GROUP BY go_id
