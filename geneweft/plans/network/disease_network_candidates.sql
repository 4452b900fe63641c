-- uses: direct_associations, gene_edges
WITH known AS (FROM direct_associations WHERE score > 0.1 AND disease_id IS NOT NULL)
SELECT disease_id, dst AS candidate_id, count(DISTINCT src) AS support
FROM known k JOIN gene_edges ON src = target_id
WHERE NOT EXISTS (FROM known WHERE disease_id = k.disease_id AND target_id = dst)
GROUP BY ALL
HAVING support >= 2
