-- uses: rna_expression_groups, protein_expression_groups
SELECT measure, count(genes) AS n_groups, max(genes) AS max_genes, avg(genes) AS avg_genes,
       stddev_samp(genes) AS std_genes
FROM (VALUES ('rna'), ('zscore'), ('protein')) measures(measure)
LEFT JOIN (
    SELECT 'rna' AS measure, rna_genes_counts AS genes FROM rna_expression_groups
    UNION ALL SELECT 'zscore', zscore_genes_counts FROM rna_expression_groups
    UNION ALL SELECT 'protein', protein_genes_counts FROM protein_expression_groups
) USING (measure)
GROUP BY measure
