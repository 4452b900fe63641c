-- uses: linking_evidence
WITH counts AS (
    SELECT disease_id AS basket, target_id AS item, count(*) AS tf,
           count(*) OVER (PARTITION BY target_id) AS df,
           (SELECT count(DISTINCT disease_id) FROM linking_evidence) AS m
    FROM linking_evidence
    GROUP BY disease_id, target_id
)
SELECT basket, item, tf, df, ln((m + 1) / (df + 1)) AS idf, tf * idf AS tf_idf
FROM counts
WHERE df >= 2
