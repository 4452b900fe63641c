-- uses: gene_edges
WITH RECURSIVE reach(origin, node) AS (
    SELECT id, id FROM genes
    UNION
    SELECT origin, dst FROM reach JOIN gene_edges ON src = node WHERE score > 0.45 AND origin < dst
)
SELECT node AS target_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach
GROUP BY node
