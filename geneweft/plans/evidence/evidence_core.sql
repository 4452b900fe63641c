SELECT id AS evs_id, sourceid AS datasource, type AS datatype, scores, e.evidence, e.target,
       e.disease, unique_association_fields
FROM evidence e
