-- uses: export_diseases
WITH per_id AS (
    SELECT id,
           coalesce(min(score) FILTER (sourceid = 'text-mining'), 0) AS ds__text_mining,
           coalesce(min(score) FILTER (sourceid = 'trial_registry'), 0) AS ds__trial_registry,
           coalesce(min(score) FILTER (sourceid = 'cohort_scan'), 0) AS ds__cohort_scan,
           coalesce(min(score) FILTER (sourceid = 'model_screen'), 0) AS ds__model_screen,
           coalesce(min(score) FILTER (sourceid = 'tissue_panel'), 0) AS ds__tissue_panel,
           coalesce(min(score) FILTER (sourceid = 'family_study'), 0) AS ds__family_study
    FROM (SELECT id, sourceid, scores.association_score AS score FROM evidence)
    GROUP BY id
)
SELECT id AS evs_id, sourceid AS datasource, type AS datatype,
       scores.association_score AS scores__association_score,
       e.evidence.drug2clinic.clinical_trial_phase.label
           AS evidence__drug2clinic__clinical_trial_phase__label,
       e.evidence.drug2clinic.status AS evidence__drug2clinic__status,
       [link.url FOR link IN e.evidence.drug2clinic.urls] AS evidence__drug2clinic__urls__url,
       e.evidence.target2drug.mechanism_of_action AS evidence__target2drug__mechanism_of_action,
       e.target.id AS target__id, e.target.target_name AS target__target_name,
       e.target.activity AS target__activity, e.target.target_class AS target__target_class,
       disease__id,
       unique_association_fields.target AS unique_association_fields__target,
       unique_association_fields.disease AS unique_association_fields__disease,
       unique_association_fields.study AS unique_association_fields__study,
       unique_association_fields.variant AS unique_association_fields__variant,
       unique_association_fields.drug AS unique_association_fields__drug,
       per_id.* EXCLUDE (id), export_diseases.* EXCLUDE (disease__id)
FROM evidence e
JOIN per_id USING (id)
JOIN export_diseases ON disease__id = e.disease.id
