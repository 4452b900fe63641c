-- uses: process_paths
SELECT go_id, path[-1] AS ancestor, min(n_links) AS distance FROM process_paths GROUP BY ALL
