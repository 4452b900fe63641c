SELECT id AS evs_id, sourceid AS datasource, type AS datatype, e.target.id AS target_id,
       e.disease.id AS disease_id, scores.association_score AS score
FROM evidence e
