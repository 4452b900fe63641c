SELECT a.harmonic_sum.overall AS score, a.target.id AS target_id, a.disease.id AS disease_id,
       a.target.gene_info.symbol AS target_name, a.disease.efo_info.label AS disease_name
FROM associations a
WHERE is_direct
