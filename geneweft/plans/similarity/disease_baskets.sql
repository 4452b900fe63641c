-- uses: direct_associations, disease_ancestor_rows
SELECT target_id, therapeutic_label, path_code, list_sort(list_distinct(list(label))) AS diseases,
       count(DISTINCT label) AS diseases_count
FROM direct_associations JOIN disease_ancestor_rows ON id = disease_id
WHERE score >= 0.1 AND target_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING diseases_count > 1
