-- uses: direct_associations, linking_evidence
SELECT target_id, disease_id,
       CASE WHEN bool_and(claimed) THEN 'association_only'
            WHEN bool_or(claimed) THEN 'both' ELSE 'evidence_only' END AS status,
       max(score) FILTER (claimed) AS score, count(*) FILTER (NOT claimed) AS n_evidence,
       max(score) FILTER (NOT claimed) AS best_evidence_score
FROM (
    SELECT target_id, disease_id, score, true AS claimed FROM direct_associations
    UNION ALL
    SELECT target_id, disease_id, score, false FROM linking_evidence
)
WHERE target_id IS NOT NULL AND disease_id IS NOT NULL
GROUP BY 1, 2
