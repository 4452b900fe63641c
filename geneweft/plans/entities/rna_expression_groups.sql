-- uses: expression_rows
SELECT organ_name, label, rna.level AS level,
       list_sort(list_distinct(list(CASE WHEN rna.level >= 2 THEN gene END))) AS rna_genes,
       list_sort(list_distinct(list(CASE WHEN rna.zscore >= 3 THEN gene END))) AS zscore_genes,
       count(DISTINCT gene) FILTER (rna.level >= 2) AS rna_genes_counts,
       count(DISTINCT gene) FILTER (rna.zscore >= 3) AS zscore_genes_counts,
       count(DISTINCT gene) AS genes_counts
FROM (SELECT *, unnest(organs) AS organ_name FROM expression_rows)
GROUP BY 1, 2, 3
