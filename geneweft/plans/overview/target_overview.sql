-- uses: direct_associations, drug_target_pairs, expression_rows, export_network_adjacency
WITH linked AS (FROM direct_associations WHERE disease_id IS NOT NULL),
best AS (
    FROM linked
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY score DESC, disease_id) = 1
)
SELECT g.id AS target_id, approved_symbol AS symbol,
       (SELECT count(DISTINCT disease_id) FROM linked l WHERE l.target_id = g.id) AS n_diseases,
       best.disease_id AS top_disease_id, best.score AS top_score,
       (SELECT count(*) FROM evidence e WHERE e.target.id = g.id) AS n_evidence,
       (SELECT count(*) FROM drug_target_pairs p WHERE p.target_id = g.id) AS n_drugs,
       (SELECT count(DISTINCT label) FROM expression_rows
        WHERE gene = g.id AND (rna.zscore >= 3 OR protein.level >= 1 OR rna.level >= 5))
           AS n_tissues,
       coalesce(degree, 0) AS degree
FROM genes g
LEFT JOIN best ON best.target_id = g.id
LEFT JOIN export_network_adjacency ON target__id = g.id
