-- uses: gene_edges, drug_target_pairs
WITH RECURSIVE reached(target_id, hops, nearest_id) USING KEY (target_id) AS (
    SELECT id, 0, id FROM genes WHERE id IN (SELECT target_id FROM drug_target_pairs)
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_id)
    FROM reached JOIN gene_edges ON src = target_id
    WHERE dst NOT IN (SELECT target_id FROM recurring.reached)
    GROUP BY dst
)
SELECT id AS target_id, hops, nearest_id FROM genes LEFT JOIN reached ON reached.target_id = id
