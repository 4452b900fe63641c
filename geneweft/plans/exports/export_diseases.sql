-- uses: disease_ids, disease_closure
SELECT code, label, definition, therapeutic_labels, path_codes, disease_id AS disease__id,
       ancestors, descendants
FROM disease_ids
JOIN (
    SELECT ancestor, list(descendant ORDER BY descendant) AS descendants
    FROM disease_closure
    GROUP BY ancestor
) ON ancestor = disease_id
