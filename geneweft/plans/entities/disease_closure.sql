-- uses: disease_ids
WITH paths AS (SELECT disease_id, unnest(path_codes) AS path FROM disease_ids),
steps AS (
    SELECT disease_id, unnest(path) AS ancestor, len(path) - generate_subscripts(path, 1) AS below
    FROM paths
)
SELECT ancestor, disease_id AS descendant, min(below)::INTEGER AS distance
FROM steps
WHERE ancestor IS NOT NULL
GROUP BY ALL
