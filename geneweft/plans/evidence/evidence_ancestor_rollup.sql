-- uses: linking_evidence, disease_closure
SELECT target_id, ancestor, count(*) AS n_evidence, count(DISTINCT disease_id) AS n_diseases,
       max(score) AS max_score, bool_or(disease_id = ancestor) AS is_direct
FROM linking_evidence JOIN disease_closure ON descendant = disease_id
GROUP BY ALL
