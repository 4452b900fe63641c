-- uses: rna_expression_groups
SELECT * EXCLUDE (rna_genes, zscore_genes) FROM rna_expression_groups
