-- uses: expression_rows
SELECT organ_name, label, protein.level AS level,
       list_sort(list_distinct(list(CASE WHEN protein.level > 0 THEN gene END))) AS protein_genes,
       count(DISTINCT gene) FILTER (protein.level > 0) AS protein_genes_counts,
       count(DISTINCT gene) AS genes_counts
FROM (SELECT *, unnest(organs) AS organ_name FROM expression_rows)
GROUP BY 1, 2, 3
