-- uses: direct_associations, disease_ancestor_rows
SELECT therapeutic_label, path_code, count(DISTINCT target_id) AS n_targets,
       count(DISTINCT disease_id) AS n_diseases
FROM direct_associations JOIN disease_ancestor_rows ON id = disease_id
WHERE score >= 0.1 AND target_id IS NOT NULL
GROUP BY ALL
