-- uses: direct_associations, expression_rows, gene_process_annotations
-- uses: ontology_trimmed_paths, protein_neighbourhoods
WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, disease_id, label, go_path_elem,
           min(go_term) AS go_term, list_sort(list(DISTINCT target_name)) AS targets
    FROM direct_associations
    JOIN expression_rows ON gene = target_id
    JOIN gene_process_annotations ON id = target_id
    JOIN (SELECT go_id, unnest(go_set[1:2]) AS go_path_elem FROM ontology_trimmed_paths)
        USING (go_id)
    WHERE score > 0.1 AND target_name IS NOT NULL
      AND disease_id NOT IN ('EFO_0000311', 'EFO_0000616', 'EFO_0000313')
      AND (rna.zscore >= 3 OR protein.level >= 1 OR rna.level >= 5)
    GROUP BY disease_id, label, go_path_elem
    HAVING count(DISTINCT target_name) > 1
),
partners AS (
    SELECT basket, node
    FROM (SELECT basket, unnest(targets) AS symbol FROM baskets)
    JOIN (SELECT symbol, unnest(nodes) AS node FROM protein_neighbourhoods) USING (symbol)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT disease_id, label, go_path_elem, go_term, targets, len(targets)::INTEGER AS targets_count,
       list_sort(list_distinct(list_concat(targets, shared))) AS targets_joint,
       len(targets_joint)::INTEGER AS targets_joint_counts
FROM baskets
LEFT JOIN (SELECT basket, list(node) AS shared FROM partners GROUP BY basket) USING (basket)
