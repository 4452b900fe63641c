-- uses: drug_reaction_signals, top_reactions_per_drug
WITH tried AS (
    SELECT e.disease.id AS disease_id, e.drug.id AS drug_id, count(*) AS n_evidence,
           count(DISTINCT e.target.id) AS n_targets
    FROM evidence e
    WHERE e.private.datatype = 'known_drug' AND e.disease.id IS NOT NULL AND e.drug.id IS NOT NULL
    GROUP BY 1, 2
)
SELECT tried.*, coalesce(n_drug, 0) AS n_reports, reaction AS top_reaction, llr AS top_llr
FROM tried
LEFT JOIN (SELECT DISTINCT drug_id, n_drug FROM drug_reaction_signals) USING (drug_id)
LEFT JOIN (FROM top_reactions_per_drug WHERE rank = 1) USING (drug_id)
