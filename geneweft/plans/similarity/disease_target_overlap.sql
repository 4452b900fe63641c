-- uses: direct_associations
WITH members AS (
    SELECT disease_id, target_id, count(*) OVER (PARTITION BY disease_id) AS size
    FROM direct_associations
    WHERE score >= 0.1 AND target_id IS NOT NULL
    GROUP BY disease_id, target_id
)
SELECT x.disease_id AS disease_a, y.disease_id AS disease_b, count(*) AS n_shared,
       x.size + y.size - n_shared AS n_either, n_shared / n_either AS jaccard
FROM members x JOIN members y USING (target_id)
WHERE x.disease_id < y.disease_id
GROUP BY x.disease_id, y.disease_id, x.size, y.size
HAVING n_shared >= 2 AND 10 * n_shared >= 3 * n_either
