SELECT gene, tissue.label, tissue.organs, tissue.rna, tissue.protein
FROM (SELECT gene, unnest(tissues) AS tissue FROM gene_expression)
