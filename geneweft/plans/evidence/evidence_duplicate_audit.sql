WITH records AS (
    SELECT *,
           [('disease', f.disease), ('drug', f.drug), ('study', f.study), ('target', f.target),
            ('variant', f.variant)] AS fields
    FROM (SELECT *, unique_association_fields AS f FROM evidence)
    WHERE broken_line IS NULL
),
fingerprints AS (
    SELECT id, sourceid AS data_source, type AS data_type, file_name AS basename,
           coalesce(array_to_string(
               ['(' || p[1] || ',' || regexp_replace(p[2], '([\\,()])', '\\\1', 'g') || ')'
                FOR p IN fields IF p[2] != 'null'], ''), '') AS hash_raw
    FROM records
)
SELECT *, sha256(hash_raw) AS hash_digest,
       if(count(*) OVER same > 1, 'duplicates', 'uniques') AS outcome,
       nullif(count(*) OVER same, 1) AS copies
FROM fingerprints
WINDOW same AS (PARTITION BY hash_raw)
