-- uses: ontology_trimmed_paths, target_baskets
SELECT 'paths' AS stage, count(*) AS n_rows FROM ontology_trimmed_paths
UNION ALL SELECT 'baskets', count(*) FROM target_baskets
UNION ALL SELECT 'model', count(DISTINCT t) FROM (SELECT unnest(targets) AS t FROM target_baskets)
UNION ALL SELECT 'synonyms', count(*) FROM genes
