-- uses: association_scores_flat, linking_evidence, export_targets, export_diseases
SELECT * EXCLUDE (degree, nodes)
FROM association_scores_flat
JOIN (
    SELECT target_id AS target__id, disease_id AS disease__id,
           list(sourceid ORDER BY sourceid NULLS FIRST, score NULLS FIRST) AS evs_datasources,
           list(score ORDER BY sourceid NULLS FIRST, score NULLS FIRST) AS evs_scores
    FROM linking_evidence
    GROUP BY 1, 2
) USING (target__id, disease__id)
JOIN export_targets USING (target__id)
JOIN export_diseases USING (disease__id)
