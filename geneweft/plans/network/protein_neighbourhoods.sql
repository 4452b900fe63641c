-- uses: protein_links_load
WITH names AS (
    SELECT f[1] AS pid, f[2] AS symbol
    FROM (SELECT string_split(line, chr(9)) AS f FROM protein_lines WHERE file_name = 'info.tsv')
    WHERE len(f) = 4 AND f[2] != '' AND NOT regexp_matches(f[2], '^(ENSG|HGNC:)')
)
SELECT x.symbol,
       [x.symbol] || list_sort(list_distinct(list(nullif(y.symbol, x.symbol)))) AS nodes,
       len(nodes)::INTEGER AS n_nodes
FROM protein_links_load
JOIN names x ON x.pid = protein1
JOIN names y ON y.pid = protein2
WHERE coexpression > 0 AND combined_score > 700
GROUP BY x.symbol
