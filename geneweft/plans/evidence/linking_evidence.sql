-- The evidence rows that name both a target and a disease.
SELECT e.target.id AS target_id, e.disease.id AS disease_id, sourceid,
       scores.association_score AS score
FROM evidence e
WHERE e.target.id IS NOT NULL AND e.disease.id IS NOT NULL
