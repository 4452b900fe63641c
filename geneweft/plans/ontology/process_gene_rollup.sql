-- uses: ontology_ancestor_distances, gene_process_annotations
SELECT ancestor AS go_id, count(DISTINCT id) FILTER (distance = 0) AS n_direct,
       count(DISTINCT id) AS n_genes
FROM ontology_ancestor_distances LEFT JOIN gene_process_annotations USING (go_id)
GROUP BY ancestor
