-- uses: direct_associations, gene_process_annotations
WITH counted AS (
    SELECT DISTINCT id, disease_id, go_id
    FROM direct_associations JOIN gene_process_annotations ON id = target_id
    WHERE score > 0.1 AND disease_id IS NOT NULL AND go_id IS NOT NULL
),
cells AS (
    SELECT *, (SELECT count(DISTINCT id) FROM counted) AS total
    FROM (SELECT disease_id, go_id, count(*) AS a FROM counted GROUP BY ALL)
    JOIN (SELECT disease_id, count(DISTINCT id) AS n_disease FROM counted GROUP BY ALL)
        USING (disease_id)
    JOIN (SELECT go_id, count(DISTINCT id) AS n_process FROM counted GROUP BY ALL) USING (go_id)
)
SELECT disease_id, go_id, a, n_disease, n_process,
       a * ln(a / n_process)
           + (n_disease - a) * ln(nullif(n_disease - a, 0) / nullif(total - n_process, 0))
           - n_disease * ln(n_disease / total) AS llr
FROM cells
