WITH mechanisms AS (SELECT id, unnest(mechanisms_of_action) AS mechanism FROM drugs),
components AS (SELECT id, unnest(mechanism.target_components) AS component FROM mechanisms)
SELECT DISTINCT id AS drug_id, component.ensembl AS target_id
FROM components
WHERE component.ensembl IS NOT NULL
