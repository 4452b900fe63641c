WITH trials AS (
    SELECT e.disease.id AS disease_id, e.drug.id AS drug_id,
           e.evidence.drug2clinic.clinical_trial_phase.label AS clinical_trial_phase,
           e.evidence.drug2clinic.status AS clinical_trial_status, e.target.target_name,
           [link.url FOR link IN e.evidence.drug2clinic.urls] AS urls,
           e.drug.molecule_type AS drug_type, e.evidence.target2drug.mechanism_of_action,
           e.target.activity, e.target.target_class
    FROM evidence e
    WHERE e.private.datatype = 'known_drug'
)
SELECT disease_id, drug_id, clinical_trial_phase, clinical_trial_status, target_name,
       list_sort(flatten(list(urls) OVER same), 'ASC', 'NULLS FIRST') AS list_urls,
       count(urls) OVER same AS list_urls_counts,
       drug_type, mechanism_of_action, activity, target_class
FROM trials
WINDOW same AS (
    PARTITION BY disease_id, drug_id, clinical_trial_phase, clinical_trial_status, target_name)
QUALIFY row_number() OVER (same ORDER BY
    drug_type DESC NULLS LAST, mechanism_of_action DESC NULLS LAST, activity DESC NULLS LAST,
    [(c IS NOT NULL, c) FOR c IN target_class] DESC NULLS LAST) = 1
