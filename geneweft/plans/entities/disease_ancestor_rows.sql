-- uses: disease_ids
SELECT *
FROM (
    SELECT disease_id AS id, label, path_code, unnest(therapeutic_labels) AS therapeutic_label
    FROM (SELECT *, unnest(ancestors) AS path_code FROM disease_ids)
)
WHERE therapeutic_label IS NOT NULL
